WITH keyed (table_name, key_id, key_number, is_keyless, content) AS (
    SELECT 'orders', order_id, NULL::INTEGER, order_id IS NULL, r::VARCHAR FROM bronze_orders r
    UNION ALL
    SELECT 'order_items', order_id, order_item_id, order_id IS NULL OR order_item_id IS NULL, r::VARCHAR
    FROM bronze_order_items r
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential, order_id IS NULL OR payment_sequential IS NULL, r::VARCHAR
    FROM bronze_order_payments r
    UNION ALL SELECT 'customers', customer_id, NULL, customer_id IS NULL, r::VARCHAR FROM bronze_customers r
    UNION ALL SELECT 'sellers', seller_id, NULL, seller_id IS NULL, r::VARCHAR FROM bronze_sellers r
    UNION ALL SELECT 'products', product_id, NULL, product_id IS NULL, r::VARCHAR FROM bronze_products r
)
SELECT table_name, key_id, key_number,
       if(is_keyless, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_id, key_number, is_keyless
HAVING is_keyless OR count(*) > 1

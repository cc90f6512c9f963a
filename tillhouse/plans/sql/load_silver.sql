WITH arrivals (table_name, is_keyless) AS (
    SELECT 'orders', order_id IS NULL FROM bronze_orders
    UNION ALL SELECT 'order_items', order_id IS NULL OR order_item_id IS NULL FROM bronze_order_items
    UNION ALL SELECT 'order_payments', order_id IS NULL OR payment_sequential IS NULL FROM bronze_order_payments
    UNION ALL SELECT 'order_reviews', false FROM raw_order_reviews
    UNION ALL SELECT 'customers', customer_id IS NULL FROM bronze_customers
    UNION ALL SELECT 'sellers', seller_id IS NULL FROM bronze_sellers
    UNION ALL SELECT 'products', product_id IS NULL FROM bronze_products
    UNION ALL SELECT 'geolocation', geolocation_zip_code_prefix IS NULL FROM bronze_geolocation
    UNION ALL SELECT 'category_translation', product_category_name IS NULL FROM bronze_category_translation
), written (table_name, rows_out) AS (
    SELECT 'orders', count(*) FROM silver_orders
    UNION ALL SELECT 'order_items', count(*) FROM silver_order_items
    UNION ALL SELECT 'order_payments', count(*) FROM silver_order_payments
    UNION ALL SELECT 'order_reviews', count(*) FROM silver_order_reviews
    UNION ALL SELECT 'customers', count(*) FROM silver_customers
    UNION ALL SELECT 'sellers', count(*) FROM silver_sellers
    UNION ALL SELECT 'products', count(*) FROM silver_products
    UNION ALL SELECT 'geolocation', count(*) FROM silver_geolocation
    UNION ALL SELECT 'category_translation', count(*) FROM silver_category_translation
)
SELECT table_name,
       count(is_keyless) AS rows_in,
       count(*) FILTER (is_keyless) AS null_key_rows,
       count(*) FILTER (NOT is_keyless) - rows_out AS surplus_rows,
       rows_out
FROM written LEFT JOIN arrivals USING (table_name)
GROUP BY table_name, rows_out

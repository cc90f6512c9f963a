WITH dangling (link_name, missing_value) AS (
    SELECT 'item_order', order_id FROM kept_order_items ANTI JOIN kept_orders USING (order_id)
    UNION ALL SELECT 'payment_order', order_id FROM kept_order_payments ANTI JOIN kept_orders USING (order_id)
    UNION ALL SELECT 'review_order', order_id FROM silver_order_reviews ANTI JOIN kept_orders USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM kept_order_items ANTI JOIN kept_products USING (product_id)
    UNION ALL SELECT 'item_seller', seller_id FROM kept_order_items ANTI JOIN kept_sellers USING (seller_id)
    UNION ALL SELECT 'order_customer', customer_id FROM kept_orders ANTI JOIN kept_customers USING (customer_id)
    UNION ALL
    SELECT 'customer_zip', customer_zip_code_prefix::VARCHAR
    FROM kept_customers ANTI JOIN bronze_geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
)
SELECT link_name, missing_value, count(*) AS child_rows
FROM dangling
WHERE missing_value IS NOT NULL
GROUP BY ALL

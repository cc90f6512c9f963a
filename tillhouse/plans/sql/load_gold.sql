SELECT 'dim_customer' AS table_name, count(*) AS row_count, 0::BIGINT AS rejected_rows, 0::BIGINT AS unmatched_rows
FROM gold_dim_customer
UNION ALL SELECT 'dim_product', count(*), 0, 0 FROM gold_dim_product
UNION ALL SELECT 'dim_seller', count(*), 0, 0 FROM gold_dim_seller
UNION ALL SELECT 'dim_time', DATE '2018-12-31' - DATE '2016-01-01' + 1, 0, 0
UNION ALL
SELECT 'dim_payment_type', count(*),
       (SELECT least(count(*), 1) FROM silver_order_payments WHERE payment_type IS NULL), 0
FROM gold_dim_payment_type
UNION ALL
SELECT 'dim_geolocation', count(*), (SELECT count(*) FROM silver_geolocation) - count(*), 0
FROM gold_dim_geolocation
UNION ALL
SELECT 'fact_order_header', count(*),
       (SELECT count(*) FROM silver_orders) - count(*),
       count(*) FILTER (customer_key = 0)
FROM gold_fact_order_header
UNION ALL
SELECT 'fact_sales', count(*),
       (SELECT count(*) FROM silver_order_items JOIN silver_orders USING (order_id)) - count(*),
       count(*) FILTER (0 IN (customer_key, product_key, seller_key))
FROM gold_fact_sales
UNION ALL
SELECT 'fact_order_reviews', count(*),
       (SELECT count(*) FROM silver_order_reviews JOIN silver_orders USING (order_id)) - count(*),
       count(*) FILTER (customer_key = 0)
FROM gold_fact_order_reviews
UNION ALL
SELECT 'fact_geolocation', count(*), (SELECT count(*) FROM order_shipments) - count(*),
       count(*) FILTER (customer_geolocation_key = 0)
FROM gold_fact_geolocation

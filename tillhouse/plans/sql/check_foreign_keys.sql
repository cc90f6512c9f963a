WITH children (foreign_key, is_null, has_parent) AS (
    SELECT 'reviews_order', order_id IS NULL, order_id IN (SELECT order_id FROM gold_fact_order_header)
    FROM gold_fact_order_reviews
    UNION ALL
    SELECT 'geolocation_order', order_id IS NULL, order_id IN (SELECT order_id FROM gold_fact_order_header)
    FROM gold_fact_geolocation
    UNION ALL
    SELECT 'sales_order', order_id IS NULL, order_id IN (SELECT order_id FROM gold_fact_order_header) FROM sale_lines
    UNION ALL
    SELECT 'customer_location', geolocation_key IS NULL,
           geolocation_key IN (SELECT geolocation_key FROM recover_geolocations)
    FROM backfill_geolocation_key
    UNION ALL
    SELECT 'seller_location', true, false FROM gold_dim_seller
    UNION ALL
    SELECT 'sales_payment', payment_key IS NULL, payment_key IN (SELECT payment_key FROM gold_dim_payment_type)
    FROM backfill_payment_key
    UNION ALL
    SELECT 'reviews_product', false, true FROM gold_fact_order_reviews
), declared (foreign_key) AS (
    VALUES ('reviews_order'), ('geolocation_order'), ('sales_order'), ('customer_location'), ('seller_location'),
           ('sales_payment'), ('reviews_product')
)
SELECT foreign_key,
       count(is_null) AS child_rows,
       count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND NOT has_parent) AS orphan_rows,
       foreign_key = 'reviews_product' AS is_enforced
FROM declared LEFT JOIN children USING (foreign_key)
GROUP BY foreign_key

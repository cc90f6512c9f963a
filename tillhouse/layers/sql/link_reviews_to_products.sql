WITH contents AS (
    SELECT DISTINCT order_id, product_key, known.product_id
    FROM silver_order_items LEFT JOIN gold_dim_product known USING (product_id)
)
SELECT review_id,
       order_id,
       ifnull(contents.product_key, -1) AS product_key,
       ifnull(product_id, 'UNKNOWN') AS product_id,
       review_score
FROM gold_fact_order_reviews LEFT JOIN contents USING (order_id)

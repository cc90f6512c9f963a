WITH sold AS (
    SELECT DISTINCT order_id,
           CASE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
               WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'undelivered' END AS punctuality
    FROM sale_lines
)
SELECT punctuality,
       count(DISTINCT order_id) AS total_orders,
       count(review_score) AS review_count,
       avg(review_score) AS avg_score,
       avg(review_comment_length) AS avg_comment_length
FROM sold LEFT JOIN (SELECT * FROM gold_fact_order_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
GROUP BY ALL

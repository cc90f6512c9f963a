WITH sold AS (
    SELECT seller_id,
           sum(price)::DECIMAL(20, 2) AS revenue,
           rank() OVER (ORDER BY sum(price) DESC) AS revenue_rank,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (order_delivered_customer_date IS NOT NULL) AS delivered_orders,
           count(DISTINCT order_id) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
               AS late_orders
    FROM sale_lines SEMI JOIN kept_sellers USING (seller_id)
    GROUP BY seller_id
), rated AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sale_lines) JOIN gold_fact_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT sold.*, ifnull(reviews, 0) AS review_count, avg_score
FROM sold LEFT JOIN rated USING (seller_id)

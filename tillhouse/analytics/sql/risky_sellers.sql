WITH paired AS (
    SELECT seller_id, sum(price) AS total_revenue, trunc(avg(review_score))::INTEGER AS avg_seller_rating
    FROM sale_lines LEFT JOIN (SELECT * FROM link_reviews_to_products WHERE product_key > 0) USING (product_id)
    GROUP BY ALL
), plain AS (
    SELECT seller_id, sum(price)::DECIMAL(20, 2) AS true_revenue
    FROM sale_lines SEMI JOIN kept_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT *
FROM paired JOIN plain USING (seller_id)
WHERE avg_seller_rating < 3
ORDER BY 2 DESC, 1
LIMIT 10

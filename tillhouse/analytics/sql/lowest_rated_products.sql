SELECT product_id, trunc(avg(review_score))::INTEGER AS avg_rating
FROM link_reviews_to_products
GROUP BY ALL
HAVING count(*) > 5
ORDER BY 2, 1
LIMIT 10

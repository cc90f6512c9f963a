SELECT product_category_name, sum(price)::DECIMAL(20, 2) AS category_revenue
FROM category_lines
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 5

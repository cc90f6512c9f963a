SELECT lesser.product_category_name AS product_a,
       greater.product_category_name AS product_b,
       count(*) AS times_bought_together
FROM category_lines lesser JOIN category_lines greater USING (order_id)
WHERE lesser.product_id < greater.product_id
GROUP BY ALL
ORDER BY 3 DESC, 1, 2

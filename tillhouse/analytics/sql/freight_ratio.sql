SELECT product_category_name,
       sum(freight_value)::DOUBLE / count(*) AS avg_shipping,
       sum(price)::DOUBLE / count(*) AS avg_price,
       100 * avg_shipping / nullif(avg_price, 0) AS freight_percentage
FROM category_lines
GROUP BY 1
ORDER BY 4 DESC NULLS LAST, 1

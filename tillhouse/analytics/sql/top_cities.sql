SELECT geolocation_city, sum(price)::DECIMAL(20, 2) AS total_sales
FROM located_lines
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10

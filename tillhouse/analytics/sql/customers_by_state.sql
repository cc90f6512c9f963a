SELECT customer_state AS geolocation_state, count(*) AS customer_count
FROM silver_customers
WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1

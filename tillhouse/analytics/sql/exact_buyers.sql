SELECT customer_state AS state, purchase_month, count(*) AS total_orders, count(DISTINCT customer_unique_id) AS buyers
FROM calendar_orders
WHERE customer_state IS NOT NULL
GROUP BY CUBE (customer_state, purchase_month)
HAVING count(*) > 0

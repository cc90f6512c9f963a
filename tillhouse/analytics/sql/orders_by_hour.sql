SELECT hour(order_purchase_timestamp)::INTEGER AS hour_of_day, count(*) AS total_orders
FROM kept_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1

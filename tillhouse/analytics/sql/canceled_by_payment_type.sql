SELECT payment_type, count(*) AS canceled_orders
FROM backfill_payment_key JOIN silver_orders USING (order_id)
WHERE payment_type IS NOT NULL AND order_status = 'canceled'
GROUP BY ALL
ORDER BY 2 DESC, 1

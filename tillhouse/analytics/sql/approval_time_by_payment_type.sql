SELECT payment_type,
       count(*) AS total_orders,
       count(order_approved_at) AS approved_orders,
       count(*) FILTER (time_to_approve_hours <= 24) AS approved_within_a_day,
       avg(time_to_approve_hours) AS avg_hours,
       max(time_to_approve_hours) AS max_hours
FROM (SELECT DISTINCT order_id, payment_type FROM backfill_payment_key) JOIN gold_fact_order_header USING (order_id)
WHERE payment_type IS NOT NULL
GROUP BY ALL

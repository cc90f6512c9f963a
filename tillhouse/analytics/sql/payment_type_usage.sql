SELECT payment_type, count(*) AS usage_count, sum(price)::DECIMAL(20, 2) AS total_paid
FROM backfill_payment_key
WHERE payment_type IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1

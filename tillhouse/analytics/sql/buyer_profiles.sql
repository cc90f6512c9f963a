SELECT customer_unique_id,
       (DATE '2018-12-31' - max(purchase_day))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM calendar_lines JOIN kept_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL

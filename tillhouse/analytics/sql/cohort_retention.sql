WITH members AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month FROM calendar_orders GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons,
       cohort_size,
       count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM calendar_orders JOIN members USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

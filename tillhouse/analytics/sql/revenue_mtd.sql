WITH days AS (
    SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY))::DATE AS full_date
), daily AS (
    SELECT full_date, ifnull(sum(price), 0)::DECIMAL(20, 2) AS daily_revenue
    FROM days LEFT JOIN sale_lines ON purchase_day = full_date
    GROUP BY ALL
)
SELECT *,
       (sum(daily_revenue) OVER (PARTITION BY date_trunc('month', full_date) ORDER BY full_date))::DECIMAL(20, 2)
           AS mtd_revenue
FROM daily

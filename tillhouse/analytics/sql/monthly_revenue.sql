SELECT year(purchase_day)::INTEGER AS calendar_year,
       month(purchase_day)::INTEGER AS calendar_month,
       sum(price)::DECIMAL(20, 2) AS monthly_revenue,
       count(*) AS total_orders
FROM calendar_lines
GROUP BY ALL
ORDER BY 1, 2

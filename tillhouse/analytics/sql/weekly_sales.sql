SELECT year(purchase_day)::INTEGER AS calendar_year,
       strftime(purchase_day, '%U')::INTEGER + (dayofweek(date_trunc('year', purchase_day)) <> 0)::INTEGER
           AS week_of_year,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS line_count,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM calendar_lines
GROUP BY ALL

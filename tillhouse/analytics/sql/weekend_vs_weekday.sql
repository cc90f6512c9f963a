SELECT if(isodow(purchase_day) >= 6, 'Weekend', 'Weekday') AS day_type,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DECIMAL(20, 2) AS total_revenue
FROM calendar_lines
GROUP BY ALL

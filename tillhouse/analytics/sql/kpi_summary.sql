SELECT ifnull(sum(price), 0)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM sale_lines

SELECT geolocation_state,
       sum(price)::DECIMAL(20, 2) AS revenue,
       sum(price)::DOUBLE / nullif((SELECT sum(price) FROM located_lines), 0) AS revenue_share
FROM located_lines
GROUP BY geolocation_state

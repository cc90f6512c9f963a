SELECT geolocation_state, sum(freight_value)::DOUBLE / count(*) AS average_shipping_cost
FROM located_lines
GROUP BY ALL
ORDER BY 2 DESC, 1

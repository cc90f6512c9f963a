SELECT geolocation_state,
       count(*) AS total_orders,
       count(delivery_time_days) AS delivered_orders,
       avg(delivery_time_days) AS avg_delivery_days,
       sum(total_freight_value)::DOUBLE / count(*) AS avg_freight
FROM gold_fact_geolocation JOIN gold_dim_geolocation ON geolocation_key = customer_geolocation_key
GROUP BY ALL

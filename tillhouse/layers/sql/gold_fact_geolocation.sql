SELECT order_id,
       ifnull(geolocation_key, 0) AS customer_geolocation_key,
       customer_geolocation_key AS seller_geolocation_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS order_purchase_time_key,
       ifnull(strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER, 0) AS order_delivered_time_key,
       freight::DECIMAL(10, 2) AS total_freight_value,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_time_days
FROM order_shipments LEFT JOIN gold_dim_geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
WHERE is_usable

SELECT DISTINCT ON (customer_key)
       customer_key, customer_id, customer_city, customer_state, geolocation_key, geolocation_zip_code_prefix
FROM gold_dim_customer
LEFT JOIN recover_geolocations ON geolocation_city = customer_city AND geolocation_state = customer_state
ORDER BY customer_key, geolocation_key

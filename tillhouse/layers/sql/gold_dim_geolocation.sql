SELECT row_number() OVER (ORDER BY geolocation_zip_code_prefix) AS geolocation_key,
       geolocation_zip_code_prefix,
       left(geolocation_city, 100) AS geolocation_city,
       left(geolocation_state, 20) AS geolocation_state
FROM silver_geolocation
WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL

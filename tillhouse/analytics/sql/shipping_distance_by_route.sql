WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip,
           [cos(radians(geolocation_lat)) * cos(radians(geolocation_lng)),
            cos(radians(geolocation_lat)) * sin(radians(geolocation_lng)),
            sin(radians(geolocation_lat))] AS direction
    FROM silver_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng IS NOT NULL
), trips AS (
    SELECT $standardized(s.seller_state) AS seller_state,
           customer_state,
           freight_value,
           2 * 6371 * asin(least(list_distance(origin.direction, destination.direction) / 2, 1)) AS km
    FROM sale_lines
    JOIN kept_sellers s USING (seller_id)
    JOIN silver_customers USING (customer_id)
    JOIN points origin ON origin.zip = seller_zip_code_prefix
    JOIN points destination ON destination.zip = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS line_count, avg(km) AS avg_distance_km, max(km) AS max_distance_km,
       sum(freight_value)::DOUBLE / count(*) AS avg_freight
FROM trips
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL

WITH zips AS (
    SELECT geolocation_zip_code_prefix,
           sum(round(geolocation_lat * 1e8)::BIGINT) / count(geolocation_lat) AS lat_units,
           sum(round(geolocation_lng * 1e8)::BIGINT) / count(geolocation_lng) AS lng_units,
           max($standardized(geolocation_city)) AS city,
           max($standardized(geolocation_state)) AS state
    FROM bronze_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY ALL
)
SELECT geolocation_zip_code_prefix,
       round(lat_units) / 1e8 AS geolocation_lat,
       round(lng_units) / 1e8 AS geolocation_lng,
       city AS geolocation_city,
       state AS geolocation_state
FROM zips

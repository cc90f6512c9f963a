SELECT $zip(geolocation_zip_code_prefix) AS geolocation_zip_code_prefix,
       $coordinate(geolocation_lat) AS geolocation_lat,
       $coordinate(geolocation_lng) AS geolocation_lng,
       $text(geolocation_city) AS geolocation_city,
       $text(geolocation_state) AS geolocation_state
FROM raw_geolocation

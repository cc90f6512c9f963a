SELECT 'payment_keys' AS repair_name, count(payment_key) AS rows_changed, count(*) AS table_rows
FROM backfill_payment_key
UNION ALL
SELECT 'recovered_locations', count(*) - (SELECT count(*) FROM gold_dim_geolocation), count(*)
FROM recover_geolocations
UNION ALL SELECT 'customer_locations', count(geolocation_key), count(*) FROM backfill_geolocation_key
UNION ALL SELECT 'unknown_product', 1, count(*) + 1 FROM gold_dim_product
UNION ALL SELECT 'orphan_reviews', count(*), count(*) FROM gold_fact_order_reviews

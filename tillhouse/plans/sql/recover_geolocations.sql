WITH unlisted AS (
    SELECT customer_city, customer_state FROM silver_customers
    EXCEPT
    SELECT geolocation_city, geolocation_state FROM gold_dim_geolocation
)
SELECT * FROM gold_dim_geolocation
UNION ALL
SELECT (SELECT count(*) FROM gold_dim_geolocation)
           + row_number() OVER (ORDER BY customer_city NULLS FIRST, customer_state NULLS FIRST),
       0,
       customer_city,
       customer_state
FROM unlisted

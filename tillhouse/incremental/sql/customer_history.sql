WITH typed AS (
    SELECT $id(customer_id) AS customer_id, $id(customer_unique_id) AS person, $zip(customer_zip_code_prefix) AS zip,
           $text(customer_city) AS city, $text(customer_state) AS state, $time(changed_at) AS changed_at
    FROM raw_customer_updates
), states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM silver_customers
    UNION ALL
    SELECT customer_id, person, zip, $standardized(city), $standardized(state), changed_at
    FROM typed
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at
        ORDER BY person DESC NULLS LAST, zip DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) = 1
), changes AS (
    SELECT *, [customer_unique_id, customer_zip_code_prefix::VARCHAR, customer_city, customer_state] AS content
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id,
       (row_number() OVER timeline)::INTEGER AS version_number,
       customer_unique_id,
       customer_zip_code_prefix,
       customer_city,
       customer_state,
       valid_from,
       lead(valid_from) OVER timeline AS valid_to,
       lead(valid_from) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)

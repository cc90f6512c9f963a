SELECT *
FROM bronze_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
             customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1

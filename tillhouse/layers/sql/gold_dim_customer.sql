SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       * EXCLUDE (customer_zip_code_prefix),
       true AS is_current
FROM silver_customers

SELECT $id(customer_id) AS customer_id,
       $id(customer_unique_id) AS customer_unique_id,
       $zip(customer_zip_code_prefix) AS customer_zip_code_prefix,
       $text(customer_city) AS customer_city,
       $text(customer_state) AS customer_state
FROM raw_customers

SELECT * REPLACE ($standardized(customer_city) AS customer_city, $standardized(customer_state) AS customer_state)
FROM kept_customers

SELECT sale_lines.*, customer_city AS geolocation_city, customer_state AS geolocation_state
FROM sale_lines JOIN silver_customers USING (customer_id)
WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL

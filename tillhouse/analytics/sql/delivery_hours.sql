SELECT customer_state AS state,
       date_diff('millisecond', order_purchase_timestamp, order_delivered_customer_date) / 3600000 AS hours
FROM silver_orders JOIN silver_customers USING (customer_id)
WHERE hours IS NOT NULL AND customer_state IS NOT NULL

SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM silver_orders JOIN silver_customers USING (customer_id)
WHERE year(order_purchase_timestamp) BETWEEN 2016 AND 2018 AND customer_unique_id IS NOT NULL

SELECT *, ifnull(freight < 100000000 AND order_purchase_timestamp IS NOT NULL, false) AS is_usable
FROM (SELECT order_id, sum(freight_value) AS freight FROM silver_order_items GROUP BY ALL)
JOIN silver_orders USING (order_id)
JOIN silver_customers USING (customer_id)

SELECT row_number() OVER (ORDER BY order_id) AS order_header_sk,
       ifnull(customer_key, 0) AS customer_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_time_key,
       ifnull(strftime(order_approved_at, '%Y%m%d')::INTEGER, 0) AS approved_time_key,
       order_id,
       order_status,
       order_purchase_timestamp,
       order_approved_at,
       date_diff('hour', order_purchase_timestamp, order_approved_at)::INTEGER AS time_to_approve_hours
FROM silver_orders LEFT JOIN gold_dim_customer USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL

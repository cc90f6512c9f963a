SELECT order_id,
       order_item_id,
       nullif(purchase_time_key, 0) AS purchase_time_key,
       nullif(approved_time_key, 0) AS approved_time_key,
       nullif(order_estimated_time_key, 0) AS order_estimated_time_key,
       nullif(order_delivered_time_key, 0) AS order_delivered_time_key
FROM gold_fact_order_header LEFT JOIN gold_fact_sales USING (order_id)

SELECT order_id,
       order_item_id,
       strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS purchase_month,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS order_purchase_time_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS order_estimated_time_key,
       ifnull(strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER, 0) AS order_delivered_time_key,
       price,
       freight_value
FROM silver_order_items JOIN merged_orders USING (order_id)
WHERE price IS NOT NULL AND freight_value IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL

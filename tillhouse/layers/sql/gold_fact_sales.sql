SELECT order_id,
       order_item_id,
       ifnull(customer_key, 0) AS customer_key,
       ifnull(product_key, 0) AS product_key,
       ifnull(seller_key, 0) AS seller_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS order_purchase_time_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS order_estimated_time_key,
       ifnull(strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER, 0) AS order_delivered_time_key,
       price,
       freight_value
FROM sale_lines
LEFT JOIN gold_dim_customer USING (customer_id)
LEFT JOIN gold_dim_product USING (product_id)
LEFT JOIN gold_dim_seller USING (seller_id)

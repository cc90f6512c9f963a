SELECT left(review_id, 150) AS review_id,
       left(order_id, 150) AS order_id,
       ifnull(customer_key, 0) AS customer_key,
       0::BIGINT AS product_key,
       ifnull(strftime(review_creation_date, '%Y%m%d')::INTEGER, 0) AS review_creation_time_key,
       ifnull(review_score, 0) AS review_score,
       ifnull(length(review_comment_message), 0)::INTEGER AS review_comment_length
FROM silver_order_reviews JOIN silver_orders USING (order_id) LEFT JOIN gold_dim_customer USING (customer_id)
WHERE review_id IS NOT NULL

SELECT order_id, header.order_status, header.customer_key, purchase_time_key, time_to_approve_hours,
       total_freight_value, delivery_time_days,
       ifnull(sold, 0) AS sale_lines, ifnull(paid, 0) AS paid_lines, ifnull(delivered, 0) AS delivered_lines,
       ifnull(prices, 0)::DECIMAL(20, 2) AS revenue, ifnull(reviews, 0) AS review_rows, review_customer_key,
       offered - ifnull(sold, 0) - ifnull(reviews, 0)
           - (purchase_time_key IS NOT NULL)::INTEGER - (total_freight_value IS NOT NULL)::INTEGER AS rejected_rows
FROM (
    SELECT order_id, count(*) AS offered
    FROM (SELECT order_id FROM silver_orders UNION ALL SELECT order_id FROM silver_order_items
          UNION ALL SELECT order_id FROM silver_order_reviews UNION ALL SELECT order_id FROM order_shipments)
    SEMI JOIN silver_orders USING (order_id)
    GROUP BY order_id
)
LEFT JOIN gold_fact_order_header AS header USING (order_id)
LEFT JOIN gold_fact_geolocation USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS sold, count(order_delivered_customer_date) AS delivered, sum(price) AS prices
    FROM sale_lines GROUP BY order_id
) USING (order_id)
LEFT JOIN (SELECT order_id, count(payment_key) AS paid FROM backfill_payment_key GROUP BY order_id) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews, max(customer_key) AS review_customer_key
    FROM gold_fact_order_reviews GROUP BY order_id
) USING (order_id)

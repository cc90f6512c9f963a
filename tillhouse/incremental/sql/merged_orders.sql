SELECT order_id,
       customer_id,
       $standardized(u.order_status) AS order_status,
       order_purchase_timestamp,
       CASE WHEN u.order_approved_at >= u.order_purchase_timestamp THEN u.order_approved_at END AS order_approved_at,
       CASE WHEN u.order_delivered_carrier_date >= u.order_approved_at
            THEN u.order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN u.order_delivered_customer_date >= u.order_delivered_carrier_date
            THEN u.order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date,
       changed_at
FROM latest_order_updates u
UNION ALL
SELECT *, NULL FROM silver_orders ANTI JOIN latest_order_updates USING (order_id)

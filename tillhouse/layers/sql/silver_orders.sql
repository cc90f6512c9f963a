SELECT order_id,
       customer_id,
       $standardized(o.order_status) AS order_status,
       order_purchase_timestamp,
       CASE WHEN o.order_approved_at >= o.order_purchase_timestamp THEN o.order_approved_at END AS order_approved_at,
       CASE WHEN o.order_delivered_carrier_date >= o.order_approved_at
            THEN o.order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN o.order_delivered_customer_date >= o.order_delivered_carrier_date
            THEN o.order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM kept_orders o

SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS total_orders,
       count(order_approved_at) AS approved_orders,
       count(order_delivered_carrier_date) AS shipped_orders,
       count(order_delivered_customer_date) AS delivered_orders,
       avg(date_diff('millisecond', order_purchase_timestamp, order_approved_at)) / 3600000 AS hours_until_approved,
       avg(date_diff('millisecond', order_purchase_timestamp, order_delivered_carrier_date)) / 3600000
           AS hours_until_shipped,
       avg(date_diff('millisecond', order_purchase_timestamp, order_delivered_customer_date)) / 3600000
           AS hours_until_delivered
FROM silver_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL

SELECT *, order_purchase_timestamp::DATE AS purchase_day
FROM silver_order_items JOIN silver_orders USING (order_id)
WHERE price IS NOT NULL AND freight_value IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL

SELECT *
FROM typed_order_updates
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY changed_at DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) = 1

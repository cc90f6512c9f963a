WITH first_payments AS (
    SELECT DISTINCT ON (order_id) order_id, payment_key, payment_type
    FROM silver_order_payments JOIN gold_dim_payment_type USING (payment_type)
    ORDER BY order_id, payment_sequential
)
SELECT order_id, order_item_id, price, payment_key, payment_type
FROM sale_lines LEFT JOIN first_payments USING (order_id)

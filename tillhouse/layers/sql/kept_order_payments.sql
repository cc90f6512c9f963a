SELECT *
FROM bronze_order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1

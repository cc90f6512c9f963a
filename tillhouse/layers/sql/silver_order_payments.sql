SELECT * REPLACE ($standardized(payment_type) AS payment_type,
                  CASE WHEN payment_value >= 0 THEN payment_value END::DECIMAL(10, 2) AS payment_value)
FROM kept_order_payments

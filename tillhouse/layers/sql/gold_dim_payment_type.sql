SELECT row_number() OVER (ORDER BY payment_type) AS payment_key,
       payment_type,
       if(payment_type IN ('credit_card', 'debit_card'), 'Card Payment', 'Other') AS payment_type_group
FROM silver_order_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type

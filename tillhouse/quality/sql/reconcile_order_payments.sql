WITH balances AS (
    SELECT order_id,
           (SELECT sum(ifnull(price, 0) + ifnull(freight_value, 0)) FROM silver_order_items WHERE order_id = o.order_id)
               AS due,
           (SELECT sum(ifnull(payment_value, 0)) FROM silver_order_payments WHERE order_id = o.order_id) AS paid
    FROM kept_orders o
)
SELECT order_id,
       ifnull(due, 0)::DECIMAL(20, 2) AS amount_due,
       ifnull(paid, 0)::DECIMAL(20, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(20, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM balances
WHERE (due = paid) IS NOT TRUE

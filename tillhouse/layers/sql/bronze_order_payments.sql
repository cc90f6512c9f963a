SELECT $id_without_cr(order_id) AS order_id,
       $int(payment_sequential) AS payment_sequential,
       $text(payment_type) AS payment_type,
       $int(payment_installments) AS payment_installments,
       $money(payment_value) AS payment_value
FROM raw_order_payments

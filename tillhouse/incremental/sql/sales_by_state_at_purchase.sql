SELECT back_then.customer_state AS state_at_purchase,
       today.customer_state AS current_state,
       count(*) AS line_count,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM sale_lines sale
LEFT JOIN customer_history back_then
    ON back_then.customer_id = sale.customer_id
   AND order_purchase_timestamp >= ifnull(back_then.valid_from, '-infinity')
   AND order_purchase_timestamp < ifnull(back_then.valid_to, 'infinity')
LEFT JOIN (SELECT * FROM customer_history WHERE is_current) today ON today.customer_id = sale.customer_id
GROUP BY ALL

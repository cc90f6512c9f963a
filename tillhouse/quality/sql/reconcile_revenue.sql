WITH left_out AS (
    SELECT * FROM bronze_order_items EXCEPT ALL SELECT * FROM kept_order_items
), outcomes AS (
    SELECT if(order_id IS NULL OR order_item_id IS NULL, 'null_key', 'repeated_key') AS outcome, price FROM left_out
    UNION ALL
    SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL THEN 'missing_date'
                WHEN price >= 0 AND freight_value >= 0 THEN 'loaded'
                ELSE 'bad_amount' END,
           price
    FROM kept_order_items LEFT JOIN kept_orders o USING (order_id)
)
SELECT outcome, count(*) AS line_count, ifnull(sum(price), 0)::DECIMAL(20, 2) AS price_total
FROM outcomes
GROUP BY ALL

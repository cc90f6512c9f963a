SELECT one.product_id, other.product_id AS companion_id, count(*) AS shared_orders
FROM basket_products one JOIN basket_products other USING (order_id)
WHERE one.product_id <> other.product_id
GROUP BY ALL
HAVING count(*) >= 2

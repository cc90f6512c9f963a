SELECT $id(order_id) AS order_id,
       $int(order_item_id) AS order_item_id,
       $id(product_id) AS product_id,
       $id(seller_id) AS seller_id,
       $time(shipping_limit_date) AS shipping_limit_date,
       $money(price) AS price,
       $money(freight_value) AS freight_value
FROM raw_order_items

SELECT *
FROM bronze_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST,
             price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1

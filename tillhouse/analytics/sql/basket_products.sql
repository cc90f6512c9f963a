SELECT DISTINCT order_id, product_id FROM sale_lines SEMI JOIN kept_products USING (product_id)

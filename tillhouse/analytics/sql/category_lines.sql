SELECT sale_lines.*, product_category_name
FROM sale_lines JOIN clean_dim_product USING (product_id)

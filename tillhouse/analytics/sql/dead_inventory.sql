SELECT product_id, product_category_name
FROM clean_dim_product
ANTI JOIN (SELECT * FROM sale_lines WHERE purchase_day BETWEEN DATE '2018-06-30' AND DATE '2018-12-31')
    USING (product_id)
UNION ALL
SELECT 'UNKNOWN', 'Unknown'

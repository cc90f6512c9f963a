SELECT * REPLACE (
    ifnull(product_category_name, 'Uncategorized') AS product_category_name,
    ifnull(product_name_length, trunc(avg(product_name_length) OVER ())::INTEGER) AS product_name_length,
    ifnull(product_description_length, trunc(avg(product_description_length) OVER ())::INTEGER)
        AS product_description_length)
FROM gold_dim_product

SELECT row_number() OVER (ORDER BY product_id) AS product_key,
       * RENAME (product_category_name_english AS product_category_name)
FROM silver_products

SELECT DISTINCT ON (product_category_name) product_category_name, product_category_name_english AS english
FROM bronze_category_translation
WHERE product_category_name IS NOT NULL
ORDER BY product_category_name, english NULLS FIRST

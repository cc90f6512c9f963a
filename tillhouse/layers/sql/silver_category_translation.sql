SELECT product_category_name, lower(trim(english, ' ')) AS product_category_name_english
FROM first_translations

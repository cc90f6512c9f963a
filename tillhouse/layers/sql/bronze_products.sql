SELECT $id(product_id) AS product_id,
       $text(product_category_name) AS product_category_name,
       $int(product_name_length) AS product_name_length,
       $int(product_description_length) AS product_description_length,
       $int(product_photos_qty) AS product_photos_qty,
       $int(product_weight_g) AS product_weight_g,
       $int(product_length_cm) AS product_length_cm,
       $int(product_height_cm) AS product_height_cm,
       $int(product_width_cm) AS product_width_cm
FROM raw_products

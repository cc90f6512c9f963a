SELECT *
FROM bronze_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name DESC NULLS LAST, product_name_length DESC NULLS LAST,
             product_description_length DESC NULLS LAST, product_photos_qty DESC NULLS LAST,
             product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST,
             product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) = 1

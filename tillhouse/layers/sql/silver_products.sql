WITH named AS (
    SELECT *,
           lower(rtrim(regexp_replace(coalesce(english, product_category_name), '[\x{a0}\t\r\n]', '', 'g'), ' '))
               AS category
    FROM kept_products LEFT JOIN first_translations USING (product_category_name)
), middles AS (
    SELECT category,
           trunc(median(product_description_length))::INTEGER AS description,
           trunc(median(product_weight_g))::INTEGER AS weight,
           trunc(median(product_length_cm))::INTEGER AS length,
           trunc(median(product_height_cm))::INTEGER AS height,
           trunc(median(product_width_cm))::INTEGER AS width
    FROM named
    GROUP BY ALL
)
SELECT product_id,
       named.category AS product_category_name_english,
       product_name_length,
       ifnull(product_description_length, description) AS product_description_length,
       ifnull(product_weight_g, weight) AS product_weight_g,
       ifnull(product_length_cm, length) AS product_length_cm,
       ifnull(product_height_cm, height) AS product_height_cm,
       ifnull(product_width_cm, width) AS product_width_cm
FROM named LEFT JOIN middles USING (category)

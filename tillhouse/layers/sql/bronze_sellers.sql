SELECT $id(seller_id) AS seller_id,
       $zip(seller_zip_code_prefix) AS seller_zip_code_prefix,
       $text(seller_city) AS seller_city,
       $text(seller_state) AS seller_state
FROM raw_sellers

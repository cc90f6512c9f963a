SELECT *
FROM bronze_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1

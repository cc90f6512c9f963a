SELECT seller_id, $standardized(seller_city) AS seller_city, $standardized(seller_state) AS seller_state
FROM kept_sellers

SELECT table_name, rule_name, max_length, unnest(string_split(column_names, ' ')) AS column_name
FROM (VALUES
    ('dim_customer', 'repeated_key', NULL, 'customer_key'),
    ('dim_customer', 'missing', NULL, 'customer_key customer_id'),
    ('dim_customer', 'too_long', 50, 'customer_id customer_unique_id customer_state'),
    ('dim_customer', 'too_long', 100, 'customer_city'),
    ('dim_product', 'repeated_key', NULL, 'product_key'),
    ('dim_product', 'missing', NULL, 'product_key product_id'),
    ('dim_product', 'too_long', 50, 'product_id'),
    ('dim_product', 'too_long', 100, 'product_category_name'),
    ('dim_seller', 'repeated_key', NULL, 'seller_key'),
    ('dim_seller', 'missing', NULL, 'seller_key seller_id'),
    ('dim_seller', 'too_long', 50, 'seller_id seller_state'),
    ('dim_seller', 'too_long', 100, 'seller_city'),
    ('dim_payment_type', 'repeated_key', NULL, 'payment_key'),
    ('dim_payment_type', 'missing', NULL, 'payment_key payment_type'),
    ('dim_payment_type', 'too_long', 50, 'payment_type payment_type_group'),
    ('dim_geolocation', 'repeated_key', NULL, 'geolocation_key'),
    ('dim_geolocation', 'missing', NULL, 'geolocation_key geolocation_zip_code_prefix'),
    ('dim_geolocation', 'too_long', 255, 'geolocation_city geolocation_state'),
    ('dim_time', 'repeated_key', NULL, 'time_key'),
    ('dim_time', 'missing', NULL, 'time_key full_date calendar_year calendar_quarter calendar_month day_of_month'),
    ('dim_time', 'missing', NULL, 'day_of_week week_of_year'),
    ('dim_time', 'too_long', 10, 'day_of_week'),
    ('fact_order_header', 'repeated_key', NULL, 'order_id'),
    ('fact_order_header', 'missing', NULL, 'order_header_sk customer_key purchase_time_key order_id'),
    ('fact_order_header', 'too_long', 20, 'order_status'),
    ('fact_order_header', 'too_long', 150, 'order_id'),
    ('fact_sales', 'missing', NULL, 'order_id order_item_id customer_key product_key seller_key price freight_value'),
    ('fact_sales', 'missing', NULL, 'order_purchase_time_key order_estimated_time_key order_delivered_time_key'),
    ('fact_sales', 'too_long', 150, 'order_id'),
    ('fact_order_reviews', 'missing', NULL, 'review_id order_id customer_key product_key'),
    ('fact_order_reviews', 'missing', NULL, 'review_creation_time_key review_score'),
    ('fact_order_reviews', 'too_long', 150, 'order_id'),
    ('fact_order_reviews', 'too_long', 250, 'review_id'),
    ('fact_geolocation', 'missing', NULL, 'order_id customer_geolocation_key seller_geolocation_key'),
    ('fact_geolocation', 'missing', NULL, 'order_purchase_time_key order_delivered_time_key total_freight_value'),
    ('fact_geolocation', 'too_long', 150, 'order_id')
) AS t(table_name, rule_name, max_length, column_names)

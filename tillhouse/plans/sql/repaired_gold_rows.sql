SELECT 'dim_customer' AS table_name, to_json(t) AS stored_row FROM gold_dim_customer t
UNION ALL SELECT 'dim_product', to_json(t) FROM clean_dim_product t
UNION ALL SELECT 'dim_product', to_json({product_key: -1, product_id: 'UNKNOWN', product_category_name: 'Unknown'})
UNION ALL SELECT 'dim_seller', to_json(t) FROM gold_dim_seller t
UNION ALL SELECT 'dim_payment_type', to_json(t) FROM gold_dim_payment_type t
UNION ALL SELECT 'dim_geolocation', to_json(t) FROM recover_geolocations t
UNION ALL
SELECT 'dim_time', to_json({time_key: strftime(d, '%Y%m%d'), full_date: d, calendar_year: year(d),
                            calendar_quarter: quarter(d), calendar_month: month(d), day_of_month: day(d),
                            day_of_week: dayname(d), week_of_year: week(d)})
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS t(d)
UNION ALL SELECT 'fact_order_header', to_json(t) FROM gold_fact_order_header t
UNION ALL SELECT 'fact_sales', to_json(t) FROM gold_fact_sales t
UNION ALL SELECT 'fact_order_reviews', to_json(t) FROM gold_fact_order_reviews t
UNION ALL SELECT 'fact_geolocation', to_json(t) FROM gold_fact_geolocation t

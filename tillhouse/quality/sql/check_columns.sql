WITH cells AS (
    SELECT 'orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_order_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_order_reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_sellers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_geolocation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_category_translation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       if(cell IS NULL, 'missing', 'too_long') AS rule_name,
       count(*) AS violations,
       max(length(cell))::INTEGER AS longest
FROM cells
WHERE length(cell) > CASE
          WHEN table_name = 'order_reviews' AND column_name IN ('review_id', 'order_id', 'review_comment_title')
              THEN 500
          WHEN regexp_matches(column_name, '_id$|_state$|^payment_type$') THEN 50
          WHEN regexp_matches(column_name, '_city$|category_name') THEN 100
          WHEN column_name = 'order_status' THEN 20 END
   OR cell IS NULL AND column_name IN ('price', 'freight_value', 'payment_type', 'review_id', 'geolocation_city',
                                       'geolocation_state', 'order_purchase_timestamp', 'order_estimated_delivery_date')
GROUP BY ALL

SELECT * REPLACE (CASE WHEN price >= 0 THEN price END::DECIMAL(10, 2) AS price,
                  CASE WHEN freight_value >= 0 THEN freight_value END::DECIMAL(10, 2) AS freight_value)
FROM kept_order_items

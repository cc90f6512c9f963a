WITH holding AS (
    SELECT product_id AS id, count(*) AS baskets FROM basket_products GROUP BY ALL
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id))::INTEGER
           AS companion_rank,
       companion_id,
       shared_orders,
       shared_orders / own.baskets AS confidence,
       shared_orders / own.baskets * (SELECT count(DISTINCT order_id) FROM basket_products) / theirs.baskets AS lift
FROM product_links JOIN holding own ON own.id = product_id JOIN holding theirs ON theirs.id = companion_id
QUALIFY companion_rank <= 3

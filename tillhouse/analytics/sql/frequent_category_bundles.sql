WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category_name AS category FROM category_lines
), baskets AS (
    SELECT count(DISTINCT order_id) AS total FROM contents
), grown (order_id, categories) AS (
    SELECT order_id, [category] FROM contents
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM grown JOIN contents USING (order_id)
    WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, (SELECT total * 0.002 FROM baskets))
)
SELECT array_to_string(categories, '|') AS bundle,
       len(categories)::INTEGER AS bundle_size,
       count(*) AS basket_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM grown
WHERE len(categories) >= 2
GROUP BY categories

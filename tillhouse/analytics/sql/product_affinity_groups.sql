WITH RECURSIVE reached (product_id, origin) AS (
    SELECT product_id, product_id FROM product_links GROUP BY product_id HAVING product_id < min(companion_id)
    UNION
    SELECT companion_id, origin FROM reached JOIN product_links USING (product_id) WHERE origin < companion_id
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL
), degrees AS (
    SELECT product_id, count(*) AS link_count FROM product_links GROUP BY ALL
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM members JOIN degrees USING (product_id)

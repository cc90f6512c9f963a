WITH persons AS (
    SELECT customer_unique_id, sum(price)::DECIMAL(20, 2) AS lifetime_value
    FROM sale_lines JOIN kept_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *
FROM persons
QUALIFY row_number() OVER (ORDER BY lifetime_value DESC, customer_unique_id NULLS FIRST) <= ceil(count(*) OVER () / 100)
ORDER BY 2 DESC, 1 NULLS FIRST

WITH sold AS (
    SELECT sum(price) AS revenue
    FROM sale_lines LEFT JOIN kept_products known USING (product_id)
    GROUP BY known.product_id
), marked AS (
    SELECT revenue, 10 * (rank() OVER (ORDER BY revenue DESC) - 1) <= count(*) OVER () - 1 AS is_top FROM sold
)
SELECT (sum(revenue) FILTER (is_top))::DECIMAL(20, 2) AS revenue_from_top_10_percent,
       sum(revenue)::DECIMAL(20, 2) AS total_global_revenue,
       100 * revenue_from_top_10_percent::DOUBLE / nullif(total_global_revenue, 0) AS percentage_contribution
FROM marked

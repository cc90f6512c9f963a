WITH cities AS (
    SELECT geolocation_city, sum(price)::DECIMAL(20, 2) AS revenue FROM located_lines GROUP BY ALL
)
SELECT *,
       (SELECT sum(revenue) FROM cities)::DECIMAL(20, 2) AS total_global_revenue,
       cume_dist() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM cities
QUALIFY revenue_rank <= 0.2

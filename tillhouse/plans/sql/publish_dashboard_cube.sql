WITH described AS (
    SELECT order_id, price, freight_value,
           date_trunc('month', purchase_day)::DATE AS purchase_month,
           if(customer_city IS NULL, NULL, customer_state) AS state,
           product_category_name AS category
    FROM calendar_lines LEFT JOIN silver_customers USING (customer_id) LEFT JOIN clean_dim_product USING (product_id)
)
SELECT grouping(purchase_month, state, category)::INTEGER AS rollup_level,
       purchase_month,
       state,
       category,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       sum(price)::DECIMAL(20, 2) AS revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight,
       sum(price)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM described
GROUP BY CUBE (purchase_month, state, category)
HAVING count(*) > 0

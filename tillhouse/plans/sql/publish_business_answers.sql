SELECT 'monthly_revenue' AS question, count(*) AS row_count FROM monthly_revenue
UNION ALL SELECT 'customers_by_state', count(*) FROM customers_by_state
UNION ALL SELECT 'top_categories', count(*) FROM top_categories
UNION ALL SELECT 'payment_type_usage', count(*) FROM payment_type_usage
UNION ALL SELECT 'freight_by_state', count(*) FROM freight_by_state
UNION ALL SELECT 'lowest_rated_products', count(*) FROM lowest_rated_products
UNION ALL SELECT 'customer_loyalty', count(*) FROM customer_loyalty
UNION ALL SELECT 'product_revenue_concentration', count(*) FROM product_revenue_concentration
UNION ALL SELECT 'canceled_by_payment_type', count(*) FROM canceled_by_payment_type
UNION ALL SELECT 'orders_by_hour', count(*) FROM orders_by_hour
UNION ALL SELECT 'basket_pairs', count(*) FROM basket_pairs
UNION ALL SELECT 'risky_sellers', count(*) FROM risky_sellers
UNION ALL SELECT 'revenue_growth_mom', count(*) FROM revenue_growth_mom
UNION ALL SELECT 'top_percent_customers', count(*) FROM top_percent_customers
UNION ALL SELECT 'dead_inventory', count(*) FROM dead_inventory
UNION ALL SELECT 'average_ticket', count(*) FROM average_ticket
UNION ALL SELECT 'top_cities', count(*) FROM top_cities
UNION ALL SELECT 'freight_ratio', count(*) FROM freight_ratio
UNION ALL SELECT 'weekend_vs_weekday', count(*) FROM weekend_vs_weekday
UNION ALL SELECT 'city_pareto', count(*) FROM city_pareto

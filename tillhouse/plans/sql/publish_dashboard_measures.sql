SELECT 'kpi_summary' AS measure, count(*) AS row_count, ifnull(sum(total_revenue), 0)::DECIMAL(30, 2) AS control_total
FROM kpi_summary
UNION ALL SELECT 'monthly_revenue', count(*), ifnull(sum(monthly_revenue), 0)::DECIMAL(30, 2) FROM monthly_revenue
UNION ALL SELECT 'top_categories', count(*), ifnull(sum(category_revenue), 0)::DECIMAL(30, 2) FROM top_categories
UNION ALL SELECT 'sales_by_state', count(*), ifnull(sum(revenue), 0)::DECIMAL(30, 2) FROM sales_by_state
UNION ALL
SELECT 'revenue_growth_yoy', count(*), ifnull(sum(prior_year_revenue), 0)::DECIMAL(30, 2) FROM revenue_growth_yoy
UNION ALL SELECT 'revenue_mtd', count(*), ifnull(sum(mtd_revenue), 0)::DECIMAL(30, 2) FROM revenue_mtd
UNION ALL SELECT 'logistics_summary', count(*), ifnull(sum(total_orders), 0)::DECIMAL(30, 2) FROM logistics_summary

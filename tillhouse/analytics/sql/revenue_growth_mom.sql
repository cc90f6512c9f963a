SELECT now.calendar_year,
       now.calendar_month,
       now.monthly_revenue AS current_month_revenue,
       earlier.monthly_revenue AS previous_month_revenue,
       100 * (now.monthly_revenue - earlier.monthly_revenue)::DOUBLE / nullif(earlier.monthly_revenue, 0)
           AS growth_percentage
FROM monthly_revenue now
ASOF LEFT JOIN monthly_revenue earlier
    ON now.calendar_year * 12 + now.calendar_month > earlier.calendar_year * 12 + earlier.calendar_month

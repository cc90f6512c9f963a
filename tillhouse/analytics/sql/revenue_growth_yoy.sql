SELECT now.calendar_year,
       now.calendar_month,
       now.monthly_revenue AS revenue,
       earlier.monthly_revenue AS prior_year_revenue,
       100 * (revenue - prior_year_revenue)::DOUBLE / nullif(prior_year_revenue, 0) AS growth_percentage
FROM monthly_revenue now
LEFT JOIN monthly_revenue earlier
    ON earlier.calendar_year = now.calendar_year - 1 AND earlier.calendar_month = now.calendar_month

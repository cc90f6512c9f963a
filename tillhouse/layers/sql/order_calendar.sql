WITH moments AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS moment
    FROM silver_orders
), days AS (
    SELECT unnest(generate_series(make_date(year(min(moment)), 1, 1), make_date(year(max(moment)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM moments
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS time_key,
       full_date,
       year(full_date)::INTEGER AS calendar_year,
       quarter(full_date)::INTEGER AS calendar_quarter,
       month(full_date)::INTEGER AS calendar_month,
       day(full_date)::INTEGER AS day_of_month,
       dayname(full_date) AS day_of_week,
       strftime(full_date, '%U')::INTEGER + (dayofweek(date_trunc('year', full_date)) <> 0)::INTEGER AS week_of_year,
       isodow(full_date) >= 6 AS is_weekend
FROM days

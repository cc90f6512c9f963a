SELECT if(accounts > 1, 'Repeat Customer', 'One-time Buyer') AS customer_type, count(*) AS total_customers
FROM (SELECT count(*) AS accounts FROM kept_customers GROUP BY customer_unique_id)
GROUP BY ALL

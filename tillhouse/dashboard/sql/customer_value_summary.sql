SELECT count(*) AS buyers, (SELECT count(*) FROM dim_customers) - count(*) AS never_purchased,
       avg(net_revenue) AS mean_lifetime_value, avg(recency_days) AS mean_recency_days
FROM dim_customers WHERE total_orders > 0

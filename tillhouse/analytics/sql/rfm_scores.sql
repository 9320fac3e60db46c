SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, recency_days, total_orders, round(net_revenue, 2) AS net_revenue
      FROM dim_customers WHERE total_orders > 0 AND recency_days IS NOT NULL)

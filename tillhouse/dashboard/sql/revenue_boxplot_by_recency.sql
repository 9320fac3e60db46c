WITH sorted AS (
    SELECT CASE WHEN recency_days <= 30 THEN '0-30 dias' WHEN recency_days <= 60 THEN '31-60 dias'
                WHEN recency_days <= 90 THEN '61-90 dias' ELSE '90+ dias' END AS band,
           count(*) AS n, list(net_revenue ORDER BY net_revenue) AS v
    FROM dim_customers WHERE total_orders > 0 GROUP BY ALL
), box AS (
    SELECT *, v[n // 4 + 1] AS q1, v[n // 2 + 1] AS median, v[3 * n // 4 + 1] AS q3 FROM sorted
)
SELECT band, n AS customers, [x FOR x IN v IF x >= q1 - 1.5 * (q3 - q1)][1] AS lower_whisker, q1, median,
       list_avg(v) AS mean, q3, [x FOR x IN v IF x <= q3 + 1.5 * (q3 - q1)][-1] AS upper_whisker
FROM box

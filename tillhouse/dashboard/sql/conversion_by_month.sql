SELECT *, purchasing_sessions / nullif(sessions, 0) AS conversion_rate
FROM (SELECT date_trunc('month', traffic_date)::DATE AS month, sum(sessions)::BIGINT AS sessions,
             sum(purchasing_sessions)::BIGINT AS purchasing_sessions
      FROM fct_site_traffic WHERE traffic_date IS NOT NULL GROUP BY ALL)

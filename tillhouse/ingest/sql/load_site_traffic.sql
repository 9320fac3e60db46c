SELECT file_date, event_date, platform, medium, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS cart_sessions,
       count(DISTINCT session_id) FILTER (event_name = 'purchase') AS purchasing_sessions,
       count(DISTINCT user_pseudo_id) AS visitors
FROM events_with_session GROUP BY ALL

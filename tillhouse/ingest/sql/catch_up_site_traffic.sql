SELECT *, false AS is_new FROM load_site_traffic
UNION ALL
SELECT file_date, event_date, platform, medium, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS cart_sessions,
       count(DISTINCT session_id) FILTER (event_name = 'purchase') AS purchasing_sessions,
       count(DISTINCT user_pseudo_id) AS visitors, true
FROM scan_event_files
WHERE strftime(file_date, '%Y%m%d') > (SELECT concat(max(event_date)) FROM load_site_traffic)
  AND file_date > ALL (SELECT file_date FROM load_site_traffic)
GROUP BY file_date, event_date, platform, medium

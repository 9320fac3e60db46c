SELECT CASE WHEN regexp_full_match(event_date, '\d{8}') AND event_date >= '0001'
            THEN try_strptime(event_date, '%Y%m%d')::DATE END AS traffic_date,
       platform, MAP {'WEB': 1, 'ANDROID': 2, 'IOS': 2}[platform] AS channel_id,
       ifnull(medium, '(not set)') AS medium, sessions, cart_sessions, purchasing_sessions, visitors
FROM load_site_traffic

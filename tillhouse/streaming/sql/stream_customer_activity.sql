SELECT user_pseudo_id, count(*) AS events, count(*) FILTER (event_name = 'view_item') AS item_views,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_name = 'purchase') AS purchases, count(DISTINCT moment::DATE) AS active_days,
       min(moment) AS first_seen_at, max(moment) AS last_seen_at
FROM (SELECT DISTINCT * FROM timed_events)
WHERE user_pseudo_id IN (SELECT identity_userpseudoid FROM raw_profiles)
GROUP BY user_pseudo_id

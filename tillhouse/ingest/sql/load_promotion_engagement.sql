SELECT user_pseudo_id, traffic_source.name AS promotion_slug,
       count(*) FILTER (event_name = 'view_promotion') AS view_count, count(*) - view_count AS select_count,
       min(event_datetime) AS first_seen_at, max(event_datetime) AS last_seen_at
FROM known_events
WHERE event_name IN ('view_promotion', 'select_promotion')
  AND promotion_slug NOT IN ('', '(direct)', '(email)', '(organic)', '(referral)', '(none)')
GROUP BY user_pseudo_id, promotion_slug

WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY user_pseudo_id ORDER BY moment) + INTERVAL 30 MINUTES AS after_gap
    FROM timed_events
)
SELECT user_pseudo_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events,
       count(*) FILTER (event_name = 'add_to_cart') > 0 AS has_cart,
       count(*) FILTER (event_name = 'purchase') > 0 AS has_purchase
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_pseudo_id ORDER BY moment) AS visit FROM marked)
GROUP BY user_pseudo_id, visit

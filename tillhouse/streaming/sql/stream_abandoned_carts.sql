SELECT DISTINCT user_pseudo_id, moment AS added_at
FROM timed_events added
WHERE event_name = 'add_to_cart'
  AND moment + INTERVAL 24 HOURS < (SELECT max(moment) FROM timed_events)
  AND NOT EXISTS (SELECT 1 FROM timed_events bought
                  WHERE bought.event_name = 'purchase' AND bought.user_pseudo_id = added.user_pseudo_id
                    AND bought.moment BETWEEN added.moment AND added.moment + INTERVAL 24 HOURS)

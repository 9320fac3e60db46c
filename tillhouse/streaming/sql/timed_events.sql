SELECT user_pseudo_id, event_name, make_timestamp(event_timestamp) AS moment
FROM web_events WHERE user_pseudo_id <> '' AND event_timestamp IS NOT NULL

SELECT user_pseudo_id, known_since, count(*) FILTER (file_date >= known_since) AS daily_events,
       count(*) AS reloaded_events, reloaded_events - daily_events AS recovered_events,
       min(file_date) FILTER (file_date < known_since) AS first_recovered_date
FROM known_events
JOIN (SELECT identity_userpseudoid AS user_pseudo_id, min(loaded_at)::DATE AS known_since
      FROM raw_profiles GROUP BY ALL) USING (user_pseudo_id)
GROUP BY user_pseudo_id, known_since

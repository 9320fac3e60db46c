-- The events of devices that some profile names, with their time cut to seconds.
SELECT *, date_trunc('second', make_timestamp(coalesce(event_timestamp, 0))) AS event_datetime
FROM web_events
WHERE user_pseudo_id IN (SELECT identity_userpseudoid FROM raw_profiles WHERE identity_userpseudoid <> '')

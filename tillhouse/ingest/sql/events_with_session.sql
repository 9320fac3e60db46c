SELECT *, traffic_source.medium AS medium,
       [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id
FROM web_events

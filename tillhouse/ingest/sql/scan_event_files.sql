SELECT file_date, e ->> 'event_date' AS event_date,
       make_timestamp(try_cast(e ->> 'event_timestamp' AS BIGINT)) AS event_time,
       e ->> 'event_name' AS event_name, e ->> 'user_pseudo_id' AS user_pseudo_id, e ->> 'platform' AS platform,
       e ->> '$.geo.country' AS geo_country, e ->> '$.geo.region' AS geo_region, e ->> '$.geo.city' AS geo_city,
       e ->> '$.device.category' AS device_category, e ->> '$.traffic_source.name' AS source_name,
       e ->> '$.traffic_source.medium' AS medium,
       try_cast([p FOR p IN json_extract(e, '$.event_params[*]') IF (p ->> 'key') = 'ga_session_id'][1]
                ->> '$.value.int_value' AS BIGINT) AS session_id,
       coalesce(json_array_length(e, '$.items'), 0)::INT AS item_count
FROM read_event_lines WHERE file_date IS NOT NULL AND e IS NOT NULL

SELECT file_date, user_pseudo_id, concat(event_date) AS event_date, event_datetime,
       concat(event_name) AS event_name, concat(geo.country) AS geo_country, concat(geo.region) AS geo_region,
       concat(geo.city) AS geo_city, concat(device.category) AS device_category,
       concat(traffic_source.name) AS traffic_source_name,
       to_json(coalesce(items, []))::VARCHAR AS items, coalesce(len(items), 0)::INT AS item_count
FROM known_events

WITH stored(source, stored_at) AS (VALUES
    ('orders', (SELECT max(instant) FROM raw_orders JOIN readable_times ON text = creationdate)),
    ('promotions', (SELECT max(instant) FROM raw_promotions JOIN readable_times ON text = lastmodifiedutc)),
    ('cdp_customer_profiles', (SELECT max(loaded_at) FROM raw_profiles)),
    ('products', NULL), ('categories', NULL), ('affiliates', NULL),
    ('ga4_site_traffic', (SELECT max(file_date) FROM web_events)),
    ('ga4_customer_behavior', (SELECT max(file_date) FROM known_events))
), dated AS (
    SELECT *, if(source LIKE 'ga4%', (SELECT max(file_date) FROM scan_event_files),
                 (SELECT max(fetched_at) FROM page_arrays WHERE stream = source AND elements IS NOT NULL)) AS arrived_at
    FROM stored
)
SELECT source, stored_at, (DATE '2026-07-16' - stored_at::DATE)::INT AS stored_age_days,
       arrived_at, (DATE '2026-07-16' - arrived_at::DATE)::INT AS arrived_age_days
FROM dated

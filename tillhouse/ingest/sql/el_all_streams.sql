WITH sizes(stream, rows_before, rows_after) AS (VALUES
    ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM el_orders)),
    ('products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM el_products)),
    ('cdp_customer_profiles', (SELECT count(*) FROM raw_profiles), (SELECT count(*) FROM el_profiles)),
    ('categories', (SELECT count(*) FROM raw_categories), (SELECT count(*) FROM el_categories)),
    ('promotions', (SELECT count(*) FROM raw_promotions), (SELECT count(*) FROM el_promotions)),
    ('affiliates', (SELECT count(*) FROM raw_affiliates), (SELECT count(*) FROM el_affiliates))
)
SELECT stream,
       (SELECT count(*) FROM page_arrays p WHERE p.stream = s.stream) AS pages,
       (SELECT count(*) FROM page_arrays p WHERE p.stream = s.stream AND elements IS NULL) AS rejected_pages,
       (SELECT count(*) FROM page_records p WHERE p.stream = s.stream) AS records,
       (SELECT count(*) FROM page_records p
        WHERE p.stream = s.stream AND record_key IS NULL AND p.stream <> 'cdp_customer_profiles')
           AS rejected_records,
       rows_before, rows_after,
       CASE WHEN stream = 'orders' THEN (SELECT max(instant) FROM order_creation_times) END AS bookmark
FROM sizes s

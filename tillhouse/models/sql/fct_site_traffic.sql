-- With integer division, it is the exact quotient that is rounded half up.
SELECT *,
       (20000 * cart_sessions + sessions) // nullif(2 * sessions, 0) / 1e4 AS cart_conversion_rate,
       (20000 * purchasing_sessions + cart_sessions) // nullif(2 * cart_sessions, 0) / 1e4
           AS checkout_conversion_rate,
       (20000 * purchasing_sessions + sessions) // nullif(2 * sessions, 0) / 1e4 AS conversion_rate
FROM (SELECT traffic_date, channel_id, medium, sum(COLUMNS('sessions|visitors'))::BIGINT
      FROM stg_ga4_site_traffic GROUP BY ALL)

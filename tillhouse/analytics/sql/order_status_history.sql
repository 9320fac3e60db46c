WITH seen AS (
    SELECT orderid AS order_id, statusdescription AS status, NULL::TIMESTAMP AS fetched_at, [0]::BIGINT[] AS turn
    FROM raw_orders
    UNION ALL
    SELECT record_key, r ->> 'statusDescription', fetched_at, [1, page_id, place]
    FROM page_records WHERE stream = 'orders' AND record_key IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
    FROM seen WINDOW w AS (PARTITION BY order_id ORDER BY turn)
), versions AS (
    SELECT order_id, version_no, status, first(fetched_at ORDER BY turn) AS valid_from, count(*) AS observations
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY turn)::INT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT order_id, version_no, status, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(version_no) OVER w IS NULL AS is_current, observations
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY version_no)

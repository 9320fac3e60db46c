WITH touch AS (
    SELECT DISTINCT ON (user_pseudo_id, event_datetime) user_pseudo_id, event_datetime AS touched_at,
           traffic_source.medium AS medium, concat(traffic_source.name) AS source_name
    FROM known_events
    WHERE event_timestamp IS NOT NULL AND medium NOT IN ('', '(none)', '(not set)')
    ORDER BY medium, source_name
), credited AS (
    SELECT order_id, touched_at, medium, source_name, purchased_at - touched_at AS waited
    FROM (SELECT * FROM fct_customer_orders JOIN stg_cdp_customer_profiles USING (customer_id)
          WHERE purchased_at IS NOT NULL) o
    ASOF JOIN touch ON touch.user_pseudo_id = o.user_pseudo_id AND purchased_at >= touched_at
)
SELECT o.order_id, purchased_at, revenue, touched_at, medium, source_name
FROM fct_customer_orders o LEFT JOIN credited c ON c.order_id = o.order_id AND waited <= INTERVAL 720 HOURS

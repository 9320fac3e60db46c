WITH tracked AS (
    SELECT nullif([p FOR p IN event_params IF p.key = 'transaction_id'][1].value.string_value, '') AS order_id,
           count(*) AS events, date_trunc('second', make_timestamp(min(event_timestamp))) AS first_event_at
    FROM web_events WHERE event_name = 'purchase' GROUP BY 1
)
SELECT coalesce(o.order_id, t.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN if(t.order_id IS NULL, 'no_id', 'no_order')
            ELSE ['untracked', 'matched', 'repeated'][1 + least(coalesce(events, 0), 2)] END AS outcome,
       order_date, channel_id, revenue, coalesce(events, 0) AS purchase_events, first_event_at
FROM fct_customer_orders o FULL JOIN tracked t ON o.order_id = t.order_id

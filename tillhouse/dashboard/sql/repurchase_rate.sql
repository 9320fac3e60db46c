WITH buyer AS (
    SELECT list(order_date ORDER BY order_date NULLS LAST) AS dates FROM standing_orders GROUP BY customer_id
)
SELECT *, repurchasers / nullif(buyers, 0) AS rate
FROM (SELECT span || ' dias' AS window_label, (SELECT count(*) FROM buyer) AS buyers,
             (SELECT count(*) FROM buyer WHERE dates[2] - dates[1] <= span) AS repurchasers
      FROM unnest([30, 60, 90]) AS spans(span))

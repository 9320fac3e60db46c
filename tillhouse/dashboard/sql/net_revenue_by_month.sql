WITH sale AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
           (SELECT sum(line_amount) FROM fct_order_line l WHERE l.order_id = o.order_id) AS sold,
           (SELECT refund_value FROM stg_customer_refunds r WHERE r.order_id = o.order_id) AS refunded
    FROM standing_orders o
)
SELECT month, coalesce(sum(sold), 0) AS gross_revenue, coalesce(sum(refunded), 0) AS refunds,
       gross_revenue - refunds AS net_revenue
FROM sales_scorecard LEFT JOIN sale USING (month) GROUP BY month

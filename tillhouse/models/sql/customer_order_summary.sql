SELECT o.customer_id, count(*) AS total_orders, coalesce(sum(revenue), 0) AS total_revenue,
       avg(revenue) AS avg_order_value, min(purchased_at) AS first_purchase_at,
       max(purchased_at) AS last_purchase_at, (DATE '2026-07-16' - max(purchased_at)::DATE)::INT AS recency_days,
       count(r.order_id) AS total_refunds, coalesce(sum(refund_value), 0) AS total_refund_value,
       total_revenue - total_refund_value AS net_revenue
FROM stg_customer_orders o LEFT JOIN stg_customer_refunds r ON r.order_id = o.order_id
GROUP BY o.customer_id

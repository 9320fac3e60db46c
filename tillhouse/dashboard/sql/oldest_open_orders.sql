SELECT row_number() OVER (ORDER BY order_date, order_id)::INT AS position, order_id, order_date,
       order_status_id AS status, channel_name AS channel, payment_method_id AS payment_method, revenue
FROM period_orders LEFT JOIN dim_channel USING (channel_id)
WHERE status <> 'Faturado' AND status <> 'Cancelado'
QUALIFY position <= 5

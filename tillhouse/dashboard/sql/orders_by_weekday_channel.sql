SELECT isodow(order_date)::INT AS day_of_week, dayname(order_date) AS day_name,
       ifnull(channel_name, 'Desconhecido') AS channel, count(*) AS orders
FROM period_orders LEFT JOIN dim_channel USING (channel_id) GROUP BY ALL

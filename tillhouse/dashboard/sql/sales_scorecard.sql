SELECT date_trunc('month', order_date)::DATE AS month, sum(line_amount) AS gmv,
       count(DISTINCT order_id) AS orders, gmv / orders AS average_ticket,
       count(DISTINCT order_id) FILTER (order_status_id = 'Cancelado') / orders AS cancellation_rate,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT sku_id) AS skus_sold
FROM fct_order_line WHERE order_date IS NOT NULL GROUP BY month

SELECT month, grouping(category) = 1 AS all_categories, category, grouping(region) = 1 AS all_regions, region,
       grouping(channel_id) = 1 AS all_channels, channel_id, sum(line_amount) AS gmv,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       gmv / orders AS average_ticket,
       count(DISTINCT order_id) FILTER (order_status_id = 'Cancelado') / orders AS cancellation_rate
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM lines_with_region WHERE order_date IS NOT NULL)
GROUP BY month, CUBE (category, region, channel_id)

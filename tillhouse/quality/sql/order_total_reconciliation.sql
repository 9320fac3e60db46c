WITH summed AS (
    SELECT order_id, revenue, count(item_id) AS line_count, coalesce(sum(quantity * price), 0) AS items_value,
           items_value + coalesce(shipping_value, 0) + coalesce(tax_value, 0) AS expected_total,
           round(revenue - expected_total, 2) AS difference
    FROM stg_customer_orders LEFT JOIN stg_customer_order_items USING (order_id)
    GROUP BY order_id, revenue, shipping_value, tax_value
)
SELECT order_id,
       CASE WHEN revenue IS NULL THEN 'no_total' WHEN line_count = 0 THEN 'no_lines'
            WHEN abs(difference) >= 0.02 THEN 'mismatch' END AS problem,
       line_count, items_value, expected_total, revenue, difference
FROM summed WHERE problem IS NOT NULL

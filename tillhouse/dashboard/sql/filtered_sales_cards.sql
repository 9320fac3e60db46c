-- Every order is listed under each setting that keeps it, and each card is computed per setting.
WITH flags(flag) AS (VALUES (true), (false)), kept_orders AS (
    SELECT DISTINCT o.order_id, o.order_status_id AS status, date_trunc('month', o.order_date)::DATE AS month,
           {all_categories: c.flag, category: if(c.flag, NULL, category),
            all_regions: r.flag, region: if(r.flag, NULL, nullif(location_region, '')),
            all_channels: h.flag, channel_id: if(h.flag, NULL, o.channel_id)} AS setting
    FROM period_orders o LEFT JOIN dim_customers USING (customer_id) LEFT JOIN period_lines l USING (order_id),
         flags c, flags r, flags h
    WHERE c.flag OR category IS NOT NULL
), kept_lines AS (
    SELECT * FROM kept_orders JOIN period_lines USING (order_id) LEFT JOIN stg_affiliates USING (affiliate_id)
    WHERE setting.all_categories OR setting.category = category
), ledger AS (
    SELECT setting, month, status, line_amount AS amount, true AS is_line FROM kept_lines
    UNION ALL
    SELECT setting, month, status, -refund_value, false FROM kept_orders JOIN stg_customer_refunds USING (order_id)
), labelled AS (
    SELECT 'top_brands' AS card, setting, brand AS label, line_amount FROM kept_lines WHERE brand <> ''
    UNION ALL SELECT 'top_categories', setting, category, line_amount FROM kept_lines WHERE category <> ''
    UNION ALL SELECT 'top_affiliates', setting, ifnull(affiliate_name, 'Sem afiliado'), line_amount
    FROM kept_lines WHERE affiliate_id <> ''
), cards(card, setting, month, label, place, value) AS (
    SELECT 'net_revenue_by_month', setting, month, NULL, NULL, coalesce(sum(amount) FILTER (status <> 'Cancelado'), 0)
    FROM ledger GROUP BY setting, month HAVING bool_or(is_line)
    UNION ALL
    SELECT 'orders_by_status', setting, month, status, NULL, count(*) FROM kept_orders
    WHERE status IN ('Pagamento Aprovado', 'Preparando Entrega', 'Faturando', 'Faturado', 'Cancelado')
    GROUP BY setting, month, status
    UNION ALL
    SELECT card, setting, NULL, label,
           row_number() OVER (PARTITION BY card, setting ORDER BY round(sum(line_amount), 2) DESC, label) AS place,
           sum(line_amount)
    FROM labelled GROUP BY card, setting, label QUALIFY place <= if(card = 'top_affiliates', 5, 10)
)
SELECT card, unnest(setting), month, label, place::INT AS position, value FROM cards

SELECT date_trunc('month', order_date)::DATE AS month, order_status_id AS status, count(*) AS orders
FROM fct_customer_orders
WHERE order_date IS NOT NULL
  AND status IN ('Pagamento Aprovado', 'Preparando Entrega', 'Faturando', 'Faturado', 'Cancelado')
GROUP BY ALL

SELECT date_trunc('month', order_date)::DATE AS month, sum(line_amount) AS revenue FROM fct_order_line GROUP BY ALL

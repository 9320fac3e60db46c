SELECT * FROM fct_order_line WHERE order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'

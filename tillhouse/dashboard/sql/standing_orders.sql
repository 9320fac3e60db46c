-- The orders that have a status and are not cancelled.
SELECT * FROM fct_customer_orders WHERE order_status_id <> 'Cancelado'

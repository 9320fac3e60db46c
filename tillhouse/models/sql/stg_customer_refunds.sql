SELECT clientid AS customer_id, orderid AS order_id, t.instant AS refunded_at, refundvalue AS refund_value
FROM raw_orders LEFT JOIN readable_times t ON t.text = refundedat
WHERE refundedat IS NOT NULL

SELECT paymentnames AS payment_method_id, paymentnames AS payment_method_name FROM raw_orders GROUP BY ALL

SELECT orderid AS order_id, clientid AS customer_id, t.instant AS purchased_at, totalvalue AS revenue,
       shippingvalue AS shipping_value, taxvalue AS tax_value, coupon, paymentnames AS payment_type,
       status AS order_status_code, statusdescription AS order_status_id, saleschannel AS channel_id,
       CASE WHEN affiliateid <> '' THEN affiliateid END AS affiliate_id
FROM raw_orders LEFT JOIN readable_times t ON t.text = authorizeddate

SELECT customer_id, order_id, coupon AS promotion_id, purchased_at, purchased_at::DATE AS order_date, revenue,
       shipping_value, tax_value, payment_type AS payment_method_id, order_status_id, channel_id, affiliate_id
FROM stg_customer_orders

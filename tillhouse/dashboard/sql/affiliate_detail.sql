SELECT affiliate_id, affiliate_name, commission_rate, value_accumulated,
       (SELECT count(*) FROM period_orders o WHERE o.affiliate_id = a.affiliate_id) AS orders_in_period
FROM dim_affiliates a

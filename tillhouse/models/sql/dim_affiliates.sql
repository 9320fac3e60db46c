SELECT a.*,
       (SELECT coalesce(sum(revenue), 0) FROM stg_customer_orders o WHERE o.affiliate_id = a.affiliate_id)
           AS value_accumulated
FROM stg_affiliates a

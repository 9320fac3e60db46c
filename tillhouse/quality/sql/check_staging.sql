WITH outcome(model, column_name, check_name, failures) AS (VALUES
    ('stg_affiliates', 'affiliate_id', 'not_null',
     (SELECT count(*) - count(affiliate_id) FROM stg_affiliates)),
    ('stg_affiliates', 'affiliate_id', 'unique',
     (SELECT count(*) FROM (SELECT affiliate_id FROM stg_affiliates GROUP BY 1 HAVING count(affiliate_id) > 1))),
    ('stg_categories', 'category_id', 'not_null',
     (SELECT count(*) - count(category_id) FROM stg_categories)),
    ('stg_categories', 'category_id', 'unique',
     (SELECT count(*) FROM (SELECT category_id FROM stg_categories GROUP BY 1 HAVING count(category_id) > 1))),
    ('stg_cdp_customer_profiles', 'customer_id', 'not_null',
     (SELECT count(*) - count(customer_id) FROM stg_cdp_customer_profiles)),
    ('stg_cdp_customer_profiles', 'customer_id', 'unique',
     (SELECT count(*) FROM (SELECT customer_id FROM stg_cdp_customer_profiles
      GROUP BY 1 HAVING count(customer_id) > 1))),
    ('stg_customer_order_items', 'order_id', 'not_null',
     (SELECT count(*) - count(order_id) FROM stg_customer_order_items)),
    ('stg_customer_order_items', 'order_id', 'relationships',
     (SELECT count(order_id) FROM stg_customer_order_items ANTI JOIN stg_customer_orders USING (order_id))),
    ('stg_customer_orders', 'affiliate_id', 'relationships',
     (SELECT count(affiliate_id) FROM stg_customer_orders ANTI JOIN stg_affiliates USING (affiliate_id))),
    ('stg_customer_orders', 'customer_id', 'not_null',
     (SELECT count(*) - count(customer_id) FROM stg_customer_orders)),
    ('stg_customer_orders', 'customer_id', 'relationships',
     (SELECT count(customer_id) FROM stg_customer_orders ANTI JOIN stg_cdp_customer_profiles USING (customer_id))),
    ('stg_customer_orders', 'order_id', 'not_null',
     (SELECT count(*) - count(order_id) FROM stg_customer_orders)),
    ('stg_customer_orders', 'order_id', 'unique',
     (SELECT count(*) FROM (SELECT order_id FROM stg_customer_orders GROUP BY 1 HAVING count(order_id) > 1))),
    ('stg_customer_refunds', 'order_id', 'not_null',
     (SELECT count(*) - count(order_id) FROM stg_customer_refunds)),
    ('stg_customer_refunds', 'order_id', 'relationships',
     (SELECT count(order_id) FROM stg_customer_refunds ANTI JOIN stg_customer_orders USING (order_id))),
    ('stg_ga4_customer_behavior', 'user_pseudo_id', 'not_null',
     (SELECT count(*) - count(user_pseudo_id) FROM stg_ga4_customer_behavior)),
    ('stg_ga4_customer_behavior', 'user_pseudo_id', 'unique',
     (SELECT count(*) FROM (SELECT user_pseudo_id FROM stg_ga4_customer_behavior
      GROUP BY 1 HAVING count(user_pseudo_id) > 1))),
    ('stg_ga4_site_traffic', 'cart_sessions', 'not_null',
     (SELECT count(*) - count(cart_sessions) FROM stg_ga4_site_traffic)),
    ('stg_ga4_site_traffic', 'sessions', 'not_null',
     (SELECT count(*) - count(sessions) FROM stg_ga4_site_traffic)),
    ('stg_ga4_site_traffic', 'traffic_date', 'not_null',
     (SELECT count(*) - count(traffic_date) FROM stg_ga4_site_traffic)),
    ('stg_products', 'product_id', 'not_null',
     (SELECT count(*) - count(product_id) FROM stg_products)),
    ('stg_products', 'product_id', 'unique',
     (SELECT count(*) FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(product_id) > 1))),
    ('stg_promotions', 'promotion_name', 'not_null',
     (SELECT count(*) - count(promotion_name) FROM stg_promotions)),
    ('stg_promotions', 'promotion_name', 'unique',
     (SELECT count(*) FROM (SELECT promotion_name FROM stg_promotions GROUP BY 1 HAVING count(promotion_name) > 1))),
    ('stg_promotions', 'utm_campaign', 'not_null',
     (SELECT count(*) - count(utm_campaign) FROM stg_promotions)),
    ('stg_promotions', 'utm_campaign', 'unique',
     (SELECT count(*) FROM (SELECT utm_campaign FROM stg_promotions GROUP BY 1 HAVING count(utm_campaign) > 1)))
)
SELECT *, failures = 0 AS passed FROM outcome

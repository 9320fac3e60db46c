SELECT p.customer_id, p.user_pseudo_id, gender, age, language_preference, COLUMNS('_opt_in$'),
       email_verified, has_verified_phone, COLUMNS('^(location|preferred|viewed)_'),
       total_events AS ga4_total_events, distinct_days_active AS ga4_distinct_days_active,
       ga4_first_seen_at, ga4_last_seen_at,
       s.* EXCLUDE (customer_id) REPLACE (
           ifnull(total_orders, 0) AS total_orders, ifnull(total_revenue, 0) AS total_revenue,
           ifnull(total_refunds, 0) AS total_refunds, ifnull(total_refund_value, 0) AS total_refund_value,
           ifnull(net_revenue, 0) AS net_revenue),
       favorite_category, favorite_brand
FROM stg_cdp_customer_profiles p
LEFT JOIN load_customer_behavior USING (user_pseudo_id)
LEFT JOIN customer_order_summary s USING (customer_id)
LEFT JOIN customer_favorites USING (customer_id)

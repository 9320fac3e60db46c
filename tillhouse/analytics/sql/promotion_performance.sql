WITH used AS (
    SELECT o.*, e.first_seen_at <= o.purchased_at AS after_exposure
    FROM standing_orders o
    LEFT JOIN stg_cdp_customer_profiles p USING (customer_id)
    LEFT JOIN load_promotion_engagement e ON e.user_pseudo_id = p.user_pseudo_id AND promotion_slug = promotion_id
)
SELECT * FROM (SELECT DISTINCT utmicampaign AS promotion_id FROM raw_promotions WHERE utmicampaign <> '') c,
    LATERAL (SELECT count(*) AS exposed_devices, coalesce(sum(view_count), 0)::BIGINT AS views,
                    coalesce(sum(select_count), 0)::BIGINT AS selects
             FROM load_promotion_engagement WHERE promotion_slug = c.promotion_id),
    LATERAL (SELECT count(*) AS orders, count(DISTINCT customer_id) AS buyers, coalesce(sum(revenue), 0) AS revenue,
                    count(*) FILTER (after_exposure) AS orders_after_exposure
             FROM used WHERE used.promotion_id = c.promotion_id)

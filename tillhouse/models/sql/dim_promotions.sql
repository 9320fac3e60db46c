SELECT * RENAME (utm_campaign AS promotion_id) FROM stg_promotions

SELECT * FROM (VALUES
    ('staging', 'stg_affiliates', (SELECT count(*) FROM stg_affiliates)),
    ('staging', 'stg_categories', (SELECT count(*) FROM stg_categories)),
    ('staging', 'stg_cdp_customer_profiles', (SELECT count(*) FROM stg_cdp_customer_profiles)),
    ('staging', 'stg_customer_order_items', (SELECT count(*) FROM stg_customer_order_items)),
    ('staging', 'stg_customer_orders', (SELECT count(*) FROM stg_customer_orders)),
    ('staging', 'stg_customer_refunds', (SELECT count(*) FROM stg_customer_refunds)),
    ('staging', 'stg_ga4_customer_behavior', (SELECT count(*) FROM stg_ga4_customer_behavior)),
    ('staging', 'stg_ga4_site_traffic', (SELECT count(*) FROM stg_ga4_site_traffic)),
    ('staging', 'stg_products', (SELECT count(*) FROM stg_products)),
    ('staging', 'stg_promotions', (SELECT count(*) FROM stg_promotions)),
    ('marts', 'dim_affiliates', (SELECT count(*) FROM dim_affiliates)),
    ('marts', 'dim_brands', (SELECT count(*) FROM dim_brands)),
    ('marts', 'dim_categories', (SELECT count(*) FROM dim_categories)),
    ('marts', 'dim_channel', (SELECT count(*) FROM dim_channel)),
    ('marts', 'dim_customers', (SELECT count(*) FROM dim_customers)),
    ('marts', 'dim_date', (SELECT count(*) FROM dim_date)),
    ('marts', 'dim_order_status', (SELECT count(*) FROM dim_order_status)),
    ('marts', 'dim_payment_methods', (SELECT count(*) FROM dim_payment_methods)),
    ('marts', 'dim_products', (SELECT count(*) FROM dim_products)),
    ('marts', 'dim_promotions', (SELECT count(*) FROM dim_promotions)),
    ('marts', 'fct_customer_orders', (SELECT count(*) FROM fct_customer_orders)),
    ('marts', 'fct_order_line', (SELECT count(*) FROM fct_order_line)),
    ('marts', 'fct_site_traffic', (SELECT count(*) FROM fct_site_traffic))
) AS built(layer, model, row_count)

WITH earlier(stream, row_key) AS (
    SELECT 'orders', orderid FROM raw_orders
    UNION ALL SELECT 'products', productid FROM raw_products
    UNION ALL SELECT 'cdp_customer_profiles', identity_cdpid FROM raw_profiles
    UNION ALL SELECT 'categories', id::VARCHAR FROM raw_categories
    UNION ALL SELECT 'promotions', name FROM raw_promotions
    UNION ALL SELECT 'affiliates', id FROM raw_affiliates
), reloaded(stream, row_key) AS (
    SELECT stream, record_key FROM last_records
    UNION ALL SELECT stream, r ->> '$.identity.cdpId' FROM page_records WHERE stream = 'cdp_customer_profiles'
), lost AS (SELECT * FROM earlier EXCEPT SELECT * FROM reloaded)
SELECT 'raw_' || replace(name, 'cdp_customer_', '') AS table_name, 'reloaded' AS action,
       (SELECT count(*) FROM earlier WHERE stream = name) AS rows_before,
       (SELECT count(*) FROM reloaded WHERE stream = name) AS rows_after,
       (SELECT count(row_key) FROM lost WHERE stream = name) AS keys_lost
FROM unnest(['orders', 'products', 'cdp_customer_profiles', 'categories', 'promotions', 'affiliates']) AS s(name)
UNION ALL SELECT 'ga4_customer_behavior', 'kept', count(*), count(*), 0 FROM load_customer_behavior
UNION ALL SELECT 'ga4_promotion_engagement', 'kept', count(*), count(*), 0 FROM load_promotion_engagement
UNION ALL SELECT 'ga4_site_traffic', 'kept', count(*), count(*), 0 FROM load_site_traffic

SELECT utmicampaign AS utm_campaign, name AS promotion_name, description, type AS promotion_type,
       isactive AS is_active, isarchived AS is_archived, hasmaxpriceperitem AS has_max_price_per_item,
       maxusage AS max_usage, t.instant AS last_modified_at, utmsource AS utm_source,
       conditionsids AS condition_ids_json
FROM raw_promotions LEFT JOIN readable_times t ON t.text = lastmodifiedutc

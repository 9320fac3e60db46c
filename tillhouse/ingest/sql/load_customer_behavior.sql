WITH viewed AS (
    SELECT user_pseudo_id, unnest(items) AS item FROM known_events
    WHERE event_name IN ('view_item', 'select_item')
), vote(user_pseudo_id, subject, choice) AS (
    SELECT user_pseudo_id, 'place', [geo_country, geo_region, geo_city] FROM customer_events
    UNION ALL SELECT user_pseudo_id, 'device', [device_category] FROM customer_events
    UNION ALL SELECT user_pseudo_id, 'category', [item.item_category] FROM viewed
    UNION ALL SELECT user_pseudo_id, 'brand', [item.item_brand] FROM viewed
), winner AS (
    SELECT user_pseudo_id, subject, first(choice ORDER BY votes DESC, choice) AS choice
    FROM (SELECT *, count(*) AS votes FROM vote WHERE choice[1] <> '' GROUP BY ALL) GROUP BY ALL
), winners AS (
    SELECT user_pseudo_id, map(list(subject), list(choice)) AS best FROM winner GROUP BY ALL
)
SELECT a.*, best['place'][1] AS location_country, best['place'][2] AS location_region,
       best['place'][3] AS location_city, best['device'][1] AS preferred_device_category,
       best['category'][1] AS viewed_top_category, best['brand'][1] AS viewed_top_brand
FROM (SELECT user_pseudo_id, count(*) AS total_events, count(DISTINCT event_date) AS distinct_days_active,
             min(event_datetime) AS ga4_first_seen_at, max(event_datetime) AS ga4_last_seen_at
      FROM customer_events GROUP BY ALL) a
LEFT JOIN winners USING (user_pseudo_id)

SELECT count(DISTINCT file_date)::INT AS days,
       (SELECT count(*) FROM known_events) AS stored_events,
       (SELECT count(DISTINCT user_pseudo_id) FROM known_events) AS stored_customers,
       (SELECT count(*) FROM load_promotion_engagement) AS engagement_rows,
       count(*) AS traffic_rows, sum(COLUMNS('sessions'))::BIGINT
FROM load_site_traffic

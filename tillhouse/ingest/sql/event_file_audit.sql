WITH audited AS (
    SELECT *, e ->> 'event_date' AS event_date,
           CASE WHEN (e ->> 'user_pseudo_id') IN (SELECT nullif(identity_userpseudoid, '') FROM raw_profiles)
                THEN e ->> 'user_pseudo_id' END AS known_id
    FROM read_event_lines
)
SELECT file_name, file_date, count(*) AS lines, count(*) FILTER (is_blank) AS blank_lines, count(e) AS events,
       lines - blank_lines - events AS rejected_lines,
       count(known_id) AS known_events, count(DISTINCT known_id) AS known_customers,
       count(*) FILTER (regexp_full_match(event_date, '\d{8}') AND try_strptime(event_date, '%Y%m%d') < file_date)
           AS late_events,
       CASE WHEN file_date IS NULL THEN 'undated'
            WHEN file_date <= (SELECT max(w.file_date) FROM web_events w) THEN 'already_scanned'
            ELSE 'pending' END AS status
FROM audited GROUP BY file_name, file_date

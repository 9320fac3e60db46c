WITH pending AS (
    SELECT file_date, ((row_number() OVER (ORDER BY file_date) + 4) // 5)::INT AS run_no
    FROM (SELECT DISTINCT file_date FROM read_event_lines)
    WHERE file_date > (SELECT coalesce(max(file_date), DATE '-infinity') FROM web_events)
), kept AS (
    SELECT 0 AS run_no, user_pseudo_id FROM known_events
    UNION ALL
    SELECT run_no, user_pseudo_id FROM scan_event_files JOIN pending USING (file_date)
    WHERE user_pseudo_id IN (SELECT nullif(identity_userpseudoid, '') FROM raw_profiles)
)
SELECT r.*,
       (SELECT count(*) FROM kept WHERE kept.run_no = r.run_no) AS matched_events,
       (SELECT count(*) FROM kept WHERE kept.run_no <= r.run_no) AS stored_events,
       (SELECT count(DISTINCT user_pseudo_id) FROM kept WHERE kept.run_no <= r.run_no) AS stored_customers
FROM (SELECT run_no, min(file_date) AS first_file_date, max(file_date) AS cursor_date, count(*)::INT AS days
      FROM pending GROUP BY run_no) r

WITH daily AS (
    SELECT file_date, count(*) AS n FROM web_events GROUP BY ALL
    UNION ALL
    SELECT file_date, count(*) FROM scan_event_files
    WHERE file_date > (SELECT coalesce(max(file_date), DATE '-infinity') FROM web_events) GROUP BY ALL
), compared AS (
    SELECT file_date, coalesce(n, 0) AS events,
           median(n) OVER (ORDER BY file_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_events
    FROM (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM daily)
    LEFT JOIN daily USING (file_date)
)
SELECT *, CASE WHEN events = 0 THEN 'missing' WHEN events < usual_events / 2 THEN 'thin' ELSE 'ok' END AS status
FROM compared

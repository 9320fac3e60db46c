-- Each event line with its file's date and, if the line is one JSON object, that object as `e`.
SELECT file_name, line, try_strptime(regexp_extract(file_name, '\d{8}'), '%Y%m%d')::DATE AS file_date,
       regexp_full_match(line, '\s*') AS is_blank,
       CASE WHEN try(json_type(line)) = 'OBJECT' THEN line::JSON END AS e
FROM event_lines

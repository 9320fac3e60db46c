WITH RECURSIVE field AS (
    SELECT stream, page_id, place, NULL::VARCHAR AS name, r AS content FROM page_records
    UNION ALL
    SELECT stream, page_id, place, concat_ws('_', name, member.key), member.value
    FROM (SELECT * FROM field WHERE json_type(content) = 'OBJECT'), json_each(content) AS member
)
SELECT stream, lower(name) AS column_name,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (page_id, place)) AS records, min(page_id) AS first_page_id
FROM field WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL

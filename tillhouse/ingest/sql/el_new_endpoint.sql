WITH RECURSIVE keyed AS (
    SELECT stream, page_id, place, r,
           if(stream = 'cdp_customer_profiles', to_json(page_id || '/' || place),
              json_extract(r, CASE stream WHEN 'orders' THEN 'orderId' WHEN 'products' THEN 'productId'
                                          WHEN 'promotions' THEN 'name' ELSE 'id' END)) AS id
    FROM page_records
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY stream, id ->> '$' ORDER BY page_id DESC, place DESC) = 1 AS is_stored
    FROM keyed WHERE json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), field AS (
    SELECT stream, page_id, place, is_stored, NULL::VARCHAR AS name, r AS content FROM kept
    UNION ALL
    SELECT stream, page_id, place, is_stored, concat_ws('_', name, member.key), member.value
    FROM (SELECT * FROM field WHERE json_type(content) = 'OBJECT'), json_each(content) AS member
)
SELECT stream, lower(name) AS column_name,
       CASE WHEN bool_and(json_type(content) = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(json_type(content) LIKE '%BIGINT' AND try_cast(content AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS column_type,
       (SELECT count(*) FROM kept WHERE kept.stream = field.stream AND kept.is_stored) AS row_count,
       count(DISTINCT (page_id, place)) FILTER (is_stored) AS filled_rows
FROM field WHERE json_type(content) NOT IN ('OBJECT', 'NULL')
GROUP BY stream, lower(name)

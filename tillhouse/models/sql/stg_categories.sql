WITH RECURSIVE node AS (
    SELECT id AS category_id, name AS category_name, NULL::BIGINT AS parent_category_id, 1 AS level,
           try_cast(children AS JSON) AS children
    FROM raw_categories
    UNION ALL
    SELECT coalesce(try_cast(child ->> 'id' AS BIGINT), 0), concat(child ->> 'name'), category_id, level + 1,
           child -> 'children'
    FROM node, unnest(json_extract(children, '$[*]')) AS listed(child)
    WHERE level < 3
)
SELECT * EXCLUDE (children) FROM node

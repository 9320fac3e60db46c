WITH RECURSIVE node AS (
    SELECT id, NULL::BIGINT AS parent, 1 AS depth, try_cast(children AS JSON) AS children FROM raw_categories
    UNION ALL
    SELECT try_cast(child ->> 'id' AS BIGINT), id, depth + 1, child -> 'children'
    FROM node, unnest(json_extract(children, '$[*]')) AS listed(child)
    WHERE regexp_full_match(child ->> 'id', '[+-]?\d{1,18}')
), reach(top, below) AS (
    SELECT id, id FROM node
    UNION
    SELECT top, id FROM reach JOIN node ON parent = below
)
SELECT top AS category_id, (SELECT min(depth) FROM node WHERE id = top) AS depth,
       count(DISTINCT below) - 1 AS descendants,
       coalesce(sum(line_amount) FILTER (below = top), 0) AS direct_revenue,
       coalesce(sum(line_amount), 0) AS total_revenue
FROM reach LEFT JOIN fct_order_line l ON l.category_id = below GROUP BY top

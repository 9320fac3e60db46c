-- Each object `r` in a page's array, with its key as text if it has a usable one.
SELECT *, CASE stream
           WHEN 'orders' THEN r ->> 'orderId' WHEN 'products' THEN r ->> 'productId'
           WHEN 'promotions' THEN r ->> 'name' WHEN 'affiliates' THEN r ->> 'id'
           WHEN 'categories' THEN try_cast(regexp_extract(r ->> 'id', '^[+-]?\d+$') AS BIGINT)::VARCHAR
       END AS record_key
FROM (SELECT page_id, stream, fetched_at, generate_subscripts(elements, 1) AS place, unnest(elements) AS r
      FROM page_arrays)
WHERE json_type(r) = 'OBJECT'

-- Each page of a known stream with its array of records, which is null if the page is rejected.
WITH opened AS (
    SELECT page_id, stream, fetched_at,
           json_extract(try_cast(body AS JSON), CASE stream
               WHEN 'orders' THEN '$.orders' WHEN 'products' THEN '$.products'
               WHEN 'cdp_customer_profiles' THEN '$.profiles' ELSE '$' END) AS found
    FROM api_pages
    WHERE stream IN ('orders', 'products', 'cdp_customer_profiles', 'categories', 'promotions', 'affiliates')
)
SELECT * EXCLUDE (found), CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS elements
FROM opened

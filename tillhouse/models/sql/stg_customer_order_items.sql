WITH item AS (
    SELECT orderid AS order_id,
           unnest(CASE WHEN try(json_type(items)) = 'ARRAY' THEN json_extract(items, '$[*]') ELSE [] END) AS e
    FROM raw_orders
)
SELECT customer_id, order_id, purchased_at,
       concat(e ->> 'itemId') AS item_id, concat(e ->> 'itemName') AS item_name,
       concat(e ->> 'brand') AS brand, concat(e ->> 'category') AS category,
       concat(e ->> 'variant') AS "variant",
       coalesce(try_cast(trunc(try_cast(e ->> 'quantity' AS DOUBLE)) AS BIGINT), 0) AS quantity,
       coalesce(try_cast(e ->> 'price' AS DOUBLE), 0) AS price
FROM item JOIN stg_customer_orders USING (order_id)

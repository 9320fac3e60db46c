SELECT concat(sku ->> 'itemId') AS sku_id, concat(sku ->> 'nameComplete') AS sku_name,
       nullif(sku ->> '$.images[0].imageUrl', '') AS image_url,
       product_id, brand_id, category_id, selling_price_low AS selling_price
FROM (SELECT *, unnest(json_extract(try_cast(bundle_items_json AS JSON), '$[*]')) AS sku FROM stg_products)

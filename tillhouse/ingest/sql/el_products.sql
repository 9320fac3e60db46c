WITH delivered AS (SELECT * FROM last_records WHERE stream = 'products'),
loaded AS (
    SELECT *, 'kept' AS change FROM raw_products WHERE productid::VARCHAR NOT IN (SELECT record_key FROM delivered)
    UNION ALL
    SELECT r ->> 'productId', r ->> 'productName', r ->> 'productReference', r ->> 'description',
           r ->> 'brand', try_cast(r ->> 'brandId' AS BIGINT), r ->> 'link', r ->> 'categoryId',
           try_cast(r ->> '$.priceRange.listPrice.lowPrice' AS DOUBLE),
           try_cast(r ->> '$.priceRange.listPrice.highPrice' AS DOUBLE),
           try_cast(r ->> '$.priceRange.sellingPrice.lowPrice' AS DOUBLE),
           try_cast(r ->> '$.priceRange.sellingPrice.highPrice' AS DOUBLE), r ->> 'categories',
           r ->> 'categoriesIds', r ->> 'productClusters', r ->> 'properties', r ->> 'items',
           if(record_key IN (SELECT productid::VARCHAR FROM raw_products), 'replaced', 'inserted')
    FROM delivered
)
SELECT * EXCLUDE (change),
       coalesce(json_array_length(try_cast(items AS JSON)), 0)::INT AS sku_count, change
FROM loaded

SELECT productid AS product_id, productname AS product_name, productreference AS product_reference,
       description, brand, brandid AS brand_id, link,
       CASE WHEN regexp_full_match(categoryid, '[+-]?\d+') THEN try_cast(categoryid AS INT) END AS category_id,
       COLUMNS('pricerange_(.*)price_(.*)price') AS '\1_price_\2',
       categories AS category_paths_json, categoriesids AS category_ids_json,
       productclusters AS product_clusters_json, properties AS properties_json, items AS bundle_items_json
FROM raw_products

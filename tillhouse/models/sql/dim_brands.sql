SELECT brandid AS brand_id, brand AS brand_name FROM raw_products GROUP BY ALL

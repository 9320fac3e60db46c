WITH weighed AS (
    SELECT customer_id, category, brand,
           sum(quantity) OVER (PARTITION BY customer_id, category)::BIGINT AS of_category,
           sum(quantity) OVER (PARTITION BY customer_id, brand)::BIGINT AS of_brand
    FROM stg_customer_order_items
)
SELECT customer_id,
       first(category ORDER BY of_category DESC, category) AS favorite_category,
       max(of_category) AS category_quantity,
       first(brand ORDER BY of_brand DESC, brand) AS favorite_brand,
       max(of_brand) AS brand_quantity
FROM weighed GROUP BY customer_id

WITH listing AS (SELECT DISTINCT ON (sku_id) * FROM dim_products WHERE sku_id <> '' ORDER BY product_id)
SELECT o.customer_id, order_id, product_id, category_id, brand_id, promotion_id, payment_method_id,
       order_status_id, channel_id, affiliate_id, o.purchased_at, order_date, item_id AS sku_id, item_name,
       brand, category, "variant", quantity, price, quantity * price AS line_amount
FROM stg_customer_order_items
JOIN fct_customer_orders o USING (order_id)
LEFT JOIN listing ON listing.sku_id = item_id

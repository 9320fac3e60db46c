WITH orphan(model, column_name, missing_value, order_id) AS (
    SELECT 'fct_customer_orders', 'customer_id', customer_id::VARCHAR, order_id
    FROM fct_customer_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_customer_orders', 'promotion_id', promotion_id::VARCHAR, order_id
    FROM fct_customer_orders ANTI JOIN dim_promotions USING (promotion_id)
    UNION ALL
    SELECT 'fct_customer_orders', 'affiliate_id', affiliate_id::VARCHAR, order_id
    FROM fct_customer_orders ANTI JOIN dim_affiliates USING (affiliate_id)
    UNION ALL
    SELECT 'fct_order_line', 'customer_id', customer_id::VARCHAR, order_id
    FROM fct_order_line ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_line', 'promotion_id', promotion_id::VARCHAR, order_id
    FROM fct_order_line ANTI JOIN dim_promotions USING (promotion_id)
    UNION ALL
    SELECT 'fct_order_line', 'affiliate_id', affiliate_id::VARCHAR, order_id
    FROM fct_order_line ANTI JOIN dim_affiliates USING (affiliate_id)
    UNION ALL
    SELECT 'fct_order_line', 'sku_id', sku_id::VARCHAR, order_id
    FROM fct_order_line ANTI JOIN dim_products USING (sku_id)
    UNION ALL
    SELECT 'fct_order_line', 'category_id', category_id::VARCHAR, order_id
    FROM fct_order_line ANTI JOIN dim_categories USING (category_id)
)
SELECT model, column_name, missing_value, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       min(order_id) AS first_order_id
FROM orphan WHERE missing_value IS NOT NULL GROUP BY ALL

WITH outcome(model, column_name, check_name, failures) AS (VALUES
    ('fct_customer_orders', 'affiliate_id', 'relationships',
     (SELECT count(affiliate_id) FROM fct_customer_orders ANTI JOIN dim_affiliates USING (affiliate_id))),
    ('fct_customer_orders', 'channel_id', 'not_null',
     (SELECT count(*) - count(channel_id) FROM fct_customer_orders)),
    ('fct_customer_orders', 'channel_id', 'relationships',
     (SELECT count(channel_id) FROM fct_customer_orders ANTI JOIN dim_channel USING (channel_id))),
    ('fct_customer_orders', 'customer_id', 'not_null',
     (SELECT count(*) - count(customer_id) FROM fct_customer_orders)),
    ('fct_customer_orders', 'customer_id', 'relationships',
     (SELECT count(customer_id) FROM fct_customer_orders ANTI JOIN dim_customers USING (customer_id))),
    ('fct_customer_orders', 'order_date', 'not_null',
     (SELECT count(*) - count(order_date) FROM fct_customer_orders)),
    ('fct_customer_orders', 'order_date', 'relationships',
     (SELECT count(order_date) FROM fct_customer_orders ANTI JOIN dim_date USING (order_date))),
    ('fct_customer_orders', 'order_id', 'not_null',
     (SELECT count(*) - count(order_id) FROM fct_customer_orders)),
    ('fct_customer_orders', 'order_id', 'unique',
     (SELECT count(*) FROM (SELECT order_id FROM fct_customer_orders GROUP BY 1 HAVING count(order_id) > 1))),
    ('fct_customer_orders', 'order_status_id', 'not_null',
     (SELECT count(*) - count(order_status_id) FROM fct_customer_orders)),
    ('fct_customer_orders', 'order_status_id', 'relationships',
     (SELECT count(order_status_id) FROM fct_customer_orders ANTI JOIN dim_order_status USING (order_status_id))),
    ('fct_customer_orders', 'payment_method_id', 'not_null',
     (SELECT count(*) - count(payment_method_id) FROM fct_customer_orders)),
    ('fct_customer_orders', 'payment_method_id', 'relationships',
     (SELECT count(payment_method_id) FROM fct_customer_orders
      ANTI JOIN dim_payment_methods USING (payment_method_id))),
    ('fct_customer_orders', 'promotion_id', 'relationships',
     (SELECT count(promotion_id) FROM fct_customer_orders ANTI JOIN dim_promotions USING (promotion_id))),
    ('fct_order_line', 'affiliate_id', 'relationships',
     (SELECT count(affiliate_id) FROM fct_order_line ANTI JOIN dim_affiliates USING (affiliate_id))),
    ('fct_order_line', 'brand_id', 'relationships',
     (SELECT count(brand_id) FROM fct_order_line ANTI JOIN dim_brands USING (brand_id))),
    ('fct_order_line', 'category_id', 'relationships',
     (SELECT count(category_id) FROM fct_order_line ANTI JOIN dim_categories USING (category_id))),
    ('fct_order_line', 'channel_id', 'not_null',
     (SELECT count(*) - count(channel_id) FROM fct_order_line)),
    ('fct_order_line', 'channel_id', 'relationships',
     (SELECT count(channel_id) FROM fct_order_line ANTI JOIN dim_channel USING (channel_id))),
    ('fct_order_line', 'customer_id', 'not_null',
     (SELECT count(*) - count(customer_id) FROM fct_order_line)),
    ('fct_order_line', 'customer_id', 'relationships',
     (SELECT count(customer_id) FROM fct_order_line ANTI JOIN dim_customers USING (customer_id))),
    ('fct_order_line', 'order_date', 'not_null',
     (SELECT count(*) - count(order_date) FROM fct_order_line)),
    ('fct_order_line', 'order_date', 'relationships',
     (SELECT count(order_date) FROM fct_order_line ANTI JOIN dim_date USING (order_date))),
    ('fct_order_line', 'order_status_id', 'not_null',
     (SELECT count(*) - count(order_status_id) FROM fct_order_line)),
    ('fct_order_line', 'order_status_id', 'relationships',
     (SELECT count(order_status_id) FROM fct_order_line ANTI JOIN dim_order_status USING (order_status_id))),
    ('fct_order_line', 'payment_method_id', 'not_null',
     (SELECT count(*) - count(payment_method_id) FROM fct_order_line)),
    ('fct_order_line', 'payment_method_id', 'relationships',
     (SELECT count(payment_method_id) FROM fct_order_line ANTI JOIN dim_payment_methods USING (payment_method_id))),
    ('fct_order_line', 'product_id', 'relationships',
     (SELECT count(product_id) FROM fct_order_line ANTI JOIN dim_products USING (product_id))),
    ('fct_order_line', 'promotion_id', 'relationships',
     (SELECT count(promotion_id) FROM fct_order_line ANTI JOIN dim_promotions USING (promotion_id))),
    ('fct_order_line', 'sku_id', 'not_null',
     (SELECT count(*) - count(sku_id) FROM fct_order_line)),
    ('fct_order_line', 'sku_id', 'relationships',
     (SELECT count(sku_id) FROM fct_order_line ANTI JOIN dim_products USING (sku_id))),
    ('fct_site_traffic', 'cart_sessions', 'not_null',
     (SELECT count(*) - count(cart_sessions) FROM fct_site_traffic)),
    ('fct_site_traffic', 'channel_id', 'relationships',
     (SELECT count(channel_id) FROM fct_site_traffic ANTI JOIN dim_channel USING (channel_id))),
    ('fct_site_traffic', 'purchasing_sessions', 'not_null',
     (SELECT count(*) - count(purchasing_sessions) FROM fct_site_traffic)),
    ('fct_site_traffic', 'sessions', 'not_null',
     (SELECT count(*) - count(sessions) FROM fct_site_traffic)),
    ('fct_site_traffic', 'traffic_date', 'not_null',
     (SELECT count(*) - count(traffic_date) FROM fct_site_traffic)),
    ('fct_site_traffic', 'traffic_date', 'relationships',
     (SELECT count(traffic_date) FROM fct_site_traffic ANTI JOIN dim_date ON order_date = traffic_date))
)
SELECT *, failures = 0 AS passed FROM outcome

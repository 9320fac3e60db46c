WITH outcome(model, column_name, check_name, failures) AS (VALUES
    ('dim_affiliates', 'affiliate_id', 'not_null',
     (SELECT count(*) - count(affiliate_id) FROM dim_affiliates)),
    ('dim_affiliates', 'affiliate_id', 'unique',
     (SELECT count(*) FROM (SELECT affiliate_id FROM dim_affiliates GROUP BY 1 HAVING count(affiliate_id) > 1))),
    ('dim_affiliates', 'value_accumulated', 'not_null',
     (SELECT count(*) - count(value_accumulated) FROM dim_affiliates)),
    ('dim_brands', 'brand_id', 'not_null',
     (SELECT count(*) - count(brand_id) FROM dim_brands)),
    ('dim_brands', 'brand_id', 'unique',
     (SELECT count(*) FROM (SELECT brand_id FROM dim_brands GROUP BY 1 HAVING count(brand_id) > 1))),
    ('dim_categories', 'category_id', 'not_null',
     (SELECT count(*) - count(category_id) FROM dim_categories)),
    ('dim_categories', 'category_id', 'unique',
     (SELECT count(*) FROM (SELECT category_id FROM dim_categories GROUP BY 1 HAVING count(category_id) > 1))),
    ('dim_channel', 'channel_id', 'not_null',
     (SELECT count(*) - count(channel_id) FROM dim_channel)),
    ('dim_channel', 'channel_id', 'unique',
     (SELECT count(*) FROM (SELECT channel_id FROM dim_channel GROUP BY 1 HAVING count(channel_id) > 1))),
    ('dim_customers', 'customer_id', 'not_null',
     (SELECT count(*) - count(customer_id) FROM dim_customers)),
    ('dim_customers', 'customer_id', 'unique',
     (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(customer_id) > 1))),
    ('dim_customers', 'total_revenue', 'not_null',
     (SELECT count(*) - count(total_revenue) FROM dim_customers)),
    ('dim_date', 'order_date', 'not_null',
     (SELECT count(*) - count(order_date) FROM dim_date)),
    ('dim_date', 'order_date', 'unique',
     (SELECT count(*) FROM (SELECT order_date FROM dim_date GROUP BY 1 HAVING count(order_date) > 1))),
    ('dim_order_status', 'order_status_id', 'not_null',
     (SELECT count(*) - count(order_status_id) FROM dim_order_status)),
    ('dim_order_status', 'order_status_id', 'unique',
     (SELECT count(*) FROM (SELECT order_status_id FROM dim_order_status
      GROUP BY 1 HAVING count(order_status_id) > 1))),
    ('dim_order_status', 'status_name', 'not_null',
     (SELECT count(*) - count(status_name) FROM dim_order_status)),
    ('dim_payment_methods', 'payment_method_id', 'not_null',
     (SELECT count(*) - count(payment_method_id) FROM dim_payment_methods)),
    ('dim_payment_methods', 'payment_method_id', 'unique',
     (SELECT count(*) FROM (SELECT payment_method_id FROM dim_payment_methods
      GROUP BY 1 HAVING count(payment_method_id) > 1))),
    ('dim_payment_methods', 'payment_method_name', 'not_null',
     (SELECT count(*) - count(payment_method_name) FROM dim_payment_methods)),
    ('dim_products', 'product_id', 'not_null',
     (SELECT count(*) - count(product_id) FROM dim_products)),
    ('dim_products', 'sku_id', 'not_null',
     (SELECT count(*) - count(sku_id) FROM dim_products)),
    ('dim_products', 'sku_id', 'unique',
     (SELECT count(*) FROM (SELECT sku_id FROM dim_products GROUP BY 1 HAVING count(sku_id) > 1))),
    ('dim_promotions', 'promotion_id', 'not_null',
     (SELECT count(*) - count(promotion_id) FROM dim_promotions)),
    ('dim_promotions', 'promotion_id', 'unique',
     (SELECT count(*) FROM (SELECT promotion_id FROM dim_promotions GROUP BY 1 HAVING count(promotion_id) > 1)))
)
SELECT *, failures = 0 AS passed FROM outcome

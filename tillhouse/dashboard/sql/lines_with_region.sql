SELECT l.*, nullif(location_region, '') AS region FROM fct_order_line l LEFT JOIN dim_customers USING (customer_id)

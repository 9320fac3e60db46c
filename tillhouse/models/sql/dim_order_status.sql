SELECT statusdescription AS order_status_id, status AS order_status_code, statusdescription AS status_name
FROM raw_orders GROUP BY ALL

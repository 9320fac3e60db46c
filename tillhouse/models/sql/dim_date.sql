WITH observed AS (
    SELECT order_date AS d FROM fct_customer_orders UNION SELECT traffic_date FROM stg_ga4_site_traffic
)
SELECT d AS order_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       monthname(d) AS month_name, day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week,
       dayname(d) AS day_name, week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM observed)

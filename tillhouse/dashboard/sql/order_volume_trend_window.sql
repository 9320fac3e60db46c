SELECT * EXCLUDE (is_forecast) FROM order_volume_trend
QUALIFY is_forecast OR max(day) FILTER (NOT is_forecast) OVER () - day < 30

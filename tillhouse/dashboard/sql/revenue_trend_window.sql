SELECT * EXCLUDE (is_forecast) FROM revenue_trend
QUALIFY is_forecast OR max(day) FILTER (NOT is_forecast) OVER () - day < 30

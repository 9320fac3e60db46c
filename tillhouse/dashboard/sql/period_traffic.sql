SELECT * FROM fct_site_traffic WHERE traffic_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'

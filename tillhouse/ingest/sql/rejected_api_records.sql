SELECT stream, page_id, NULL::INT AS position, 'unreadable_page' AS problem FROM page_arrays WHERE elements IS NULL
UNION ALL
SELECT stream, page_id, (place - 1)::INT, 'missing_key' FROM page_records
WHERE record_key IS NULL AND stream <> 'cdp_customer_profiles'

-- The record that wins for each key of each stream.
SELECT DISTINCT ON (stream, record_key) * FROM page_records
WHERE record_key IS NOT NULL ORDER BY page_id DESC, place DESC

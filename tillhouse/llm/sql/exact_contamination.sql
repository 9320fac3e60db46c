-- Every stretch of every document is compared with every window of that length.
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
    SELECT id AS item_id, words[place:place + 9] AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(place)
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, place, words[place:place + width - 1] AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS width FROM phrases),
         unnest(generate_series(1, len(words) - width + 1)) AS starts(place)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM stretches JOIN phrases USING (phrase)
)
SELECT id AS doc_id,
       len(words) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)

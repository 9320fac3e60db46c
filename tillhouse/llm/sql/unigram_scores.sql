-- The columns of the language model scores that follow from word counts alone.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM lowered_words
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN training_ids USING (doc_id) GROUP BY token
)
SELECT doc_id,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id

WITH delivered AS (SELECT * FROM last_records WHERE stream = 'categories'),
loaded AS (
    SELECT *, 'kept' AS change FROM raw_categories WHERE id::VARCHAR NOT IN (SELECT record_key FROM delivered)
    UNION ALL
    SELECT try_cast(r ->> 'id' AS BIGINT), r ->> 'name', r ->> 'children',
           if(record_key IN (SELECT id::VARCHAR FROM raw_categories), 'replaced', 'inserted')
    FROM delivered
)
SELECT * EXCLUDE (change),
       coalesce(json_array_length(try_cast(children AS JSON)), 0)::INT AS child_count, change
FROM loaded

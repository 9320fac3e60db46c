WITH delivered AS (SELECT * FROM last_records WHERE stream = 'affiliates'),
loaded AS (
    SELECT *, 'kept' AS change FROM raw_affiliates WHERE id::VARCHAR NOT IN (SELECT record_key FROM delivered)
    UNION ALL
    SELECT r ->> 'id', r ->> 'name', r ->> 'followUpEmail', r ->> 'storeHandle',
           try_cast(r ->> 'comission' AS DOUBLE),
           if(record_key IN (SELECT id::VARCHAR FROM raw_affiliates), 'replaced', 'inserted')
    FROM delivered
)
SELECT * FROM loaded

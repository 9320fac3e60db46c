WITH delivered AS (SELECT * FROM last_records WHERE stream = 'promotions'),
loaded AS (
    SELECT *, 'kept' AS change FROM raw_promotions WHERE name::VARCHAR NOT IN (SELECT record_key FROM delivered)
    UNION ALL
    SELECT r ->> 'name', r ->> 'description', r ->> 'type', try_cast(r ->> 'isActive' AS BOOLEAN),
           try_cast(r ->> 'isArchived' AS BOOLEAN), try_cast(r ->> 'hasMaxPricePerItem' AS BOOLEAN),
           try_cast(r ->> 'maxUsage' AS BIGINT), r ->> 'lastModifiedUtc', r ->> 'utmSource',
           r ->> 'utmiCampaign', r ->> 'conditionsIds',
           if(record_key IN (SELECT name::VARCHAR FROM raw_promotions), 'replaced', 'inserted')
    FROM delivered
)
SELECT * EXCLUDE (change),
       coalesce(json_array_length(try_cast(conditionsids AS JSON)), 0)::INT AS condition_count, change
FROM loaded

-- The readable creation times of the order records that are not rejected.
WITH spelled AS (
    SELECT DISTINCT text,
           regexp_extract(
               regexp_replace(trim(text, ' '), '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)$', '\3-\2-\1 \4'),
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']) AS part
    FROM (SELECT r ->> 'creationDate' AS text FROM page_records
          WHERE stream = 'orders' AND record_key IS NOT NULL)
), numbered AS (
    SELECT text, try_cast(part.day AS DATE) AS day,
           ('0' || part.h)::INT AS h, ('0' || part.m)::INT AS m, ('0' || part.s)::INT AS s,
           (part.sign || '1')::INT * (60 * ('0' || part.zone_h)::INT + ('0' || part.zone_m)::INT) AS zone
    FROM spelled
)
SELECT text, day + to_hours(h) + to_minutes(m - zone) + to_seconds(s) AS instant
FROM numbered
WHERE year(day) > 0 AND h < 24 AND m < 60 AND s < 60

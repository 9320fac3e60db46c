WITH RECURSIVE held(customer_id, kind, identifier) AS (
    SELECT identity_cdpid, 'device', identity_userpseudoid FROM raw_profiles
    UNION SELECT identity_cdpid, 'document', identity_documentid FROM raw_profiles
    UNION SELECT identity_cdpid, 'email',
                 lower(trim(unnest(try_cast(identity_emails AS JSON) ->> '$[*].address'), ' '))
          FROM raw_profiles
), linked AS (
    SELECT DISTINCT a.customer_id AS near, b.customer_id AS far
    FROM held a JOIN held b USING (kind, identifier) WHERE identifier <> '' AND a.customer_id <> b.customer_id
), reach(customer_id, other) AS (
    SELECT identity_cdpid, identity_cdpid FROM raw_profiles WHERE identity_cdpid IS NOT NULL
    UNION
    SELECT customer_id, far FROM reach JOIN linked ON near = other
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY customer_id

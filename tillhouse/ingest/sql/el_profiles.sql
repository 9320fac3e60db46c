WITH loaded AS (
    SELECT *, false AS is_new FROM raw_profiles
    UNION ALL
    SELECT (SELECT coalesce(max(load_seq), 0) FROM raw_profiles) + row_number() OVER (ORDER BY page_id, place),
           fetched_at,
           r ->> '$.identity.cdpId', r ->> '$.identity.userPseudoId', r ->> '$.identity.documentId',
           r ->> '$.identity.documentType', r ->> '$.identity.firstName', r ->> '$.identity.lastName',
           r ->> '$.identity.emails', r ->> '$.identity.phones', r ->> '$.descriptive.gender',
           r ->> '$.descriptive.birthDate', r ->> '$.descriptive.languagePreference',
           try_cast(r ->> '$.descriptive.communicationPreferences.emailOptIn' AS BOOLEAN),
           try_cast(r ->> '$.descriptive.communicationPreferences.smsOptIn' AS BOOLEAN),
           try_cast(r ->> '$.descriptive.communicationPreferences.pushOptIn' AS BOOLEAN),
           try_cast(r ->> '$.descriptive.communicationPreferences.whatsappOptIn' AS BOOLEAN), true
    FROM page_records WHERE stream = 'cdp_customer_profiles'
)
SELECT * EXCLUDE (is_new),
       coalesce(json_array_length(try_cast(identity_emails AS JSON)), 0)::INT AS email_count, is_new
FROM loaded

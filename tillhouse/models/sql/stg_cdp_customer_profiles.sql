WITH latest AS (
    SELECT *,
           CASE WHEN regexp_full_match(descriptive_birthdate, '\d{4}-\d\d-\d\d')
                     AND descriptive_birthdate >= '0001'
                THEN try_cast(descriptive_birthdate AS DATE) END AS born,
           CASE WHEN try(json_type(identity_emails)) = 'ARRAY'
                THEN json_extract(identity_emails, '$[*]') ELSE [] END AS emails,
           CASE WHEN try(json_type(identity_phones)) = 'ARRAY'
                THEN json_extract(identity_phones, '$[*]') ELSE [] END AS phones
    FROM raw_profiles
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY identity_cdpid)
), chosen AS (
    SELECT *, list_concat([e FOR e IN emails IF (e ->> 'isPrimary') = 'true'], emails)[1] AS email FROM latest
)
SELECT identity_cdpid AS customer_id, identity_userpseudoid AS user_pseudo_id,
       identity_firstname AS first_name, identity_lastname AS last_name,
       first_name || ' ' || last_name AS full_name,
       identity_documentid AS document_id, identity_documenttype AS document_type,
       descriptive_gender AS gender, born AS birth_date, (2026 - year(born))::INT AS age,
       descriptive_languagepreference AS language_preference,
       COLUMNS('descriptive_communicationpreferences_(.*)optin') AS '\1_opt_in',
       nullif(email ->> 'address', '') AS primary_email,
       (email ->> 'verified') IS NOT DISTINCT FROM 'true' AS email_verified,
       len([p FOR p IN phones IF (p ->> 'verified') = 'true']) > 0 AS has_verified_phone
FROM chosen

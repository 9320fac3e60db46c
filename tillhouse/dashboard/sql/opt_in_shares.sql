SELECT flag, customers, customers / nullif(identified, 0) AS share
FROM (SELECT unnest(['Email opt-in', 'SMS opt-in', 'Push opt-in', 'WhatsApp opt-in',
                     'Email verificado', 'Telefone verificado']) AS flag,
             unnest([count(*) FILTER (email_opt_in), count(*) FILTER (sms_opt_in),
                     count(*) FILTER (push_opt_in), count(*) FILTER (whatsapp_opt_in),
                     count(*) FILTER (email_verified), count(*) FILTER (has_verified_phone)]) AS customers,
             count(customer_id) AS identified
      FROM stg_cdp_customer_profiles)

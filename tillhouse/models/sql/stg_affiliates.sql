SELECT * FROM raw_affiliates AS a(affiliate_id, affiliate_name, follow_up_email, store_handle, commission_rate)

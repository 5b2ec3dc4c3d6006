SELECT good, amount, event_ts, category, ip, country_id, prefix_len, country_name FROM enriched

SELECT good, amount, event_ts, category, ip, line_id, network, country_id FROM purchases JOIN matches USING (ip)

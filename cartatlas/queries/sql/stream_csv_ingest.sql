SELECT delivered.line_id, good, amount, event_ts, category, ip, country_id
FROM delivered LEFT JOIN (SELECT * FROM best_blocks WHERE release = 'current') USING (ip)

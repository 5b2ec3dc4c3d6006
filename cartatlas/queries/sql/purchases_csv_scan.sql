SELECT good, amount, event_ts, category, ip FROM delivered

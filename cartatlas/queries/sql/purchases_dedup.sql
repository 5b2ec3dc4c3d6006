SELECT good, amount, event_ts, category, ip, count(*) AS copy_count,
       floor(epoch(min(received_at)))::BIGINT AS first_received_ts
FROM purchases GROUP BY ALL

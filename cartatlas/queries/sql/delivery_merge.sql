SELECT min(line_id) AS first_line_id, good, amount, event_ts, category, ip
FROM delivered AS d
WHERE NOT EXISTS (
    SELECT 1 FROM purchases AS p
    WHERE p.good IS NOT DISTINCT FROM d.good AND p.amount IS NOT DISTINCT FROM d.amount
      AND p.event_ts IS NOT DISTINCT FROM d.event_ts AND p.category IS NOT DISTINCT FROM d.category
      AND p.ip IS NOT DISTINCT FROM d.ip)
GROUP BY ALL

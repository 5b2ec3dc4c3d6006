SELECT ip, line_id, network, coalesce(is_host, false) AS is_host, coalesce(is_match, false) AS is_match
FROM (SELECT DISTINCT ip FROM purchases WHERE ip IS NOT NULL)
LEFT JOIN (SELECT * FROM containment WHERE release = 'current') USING (ip)

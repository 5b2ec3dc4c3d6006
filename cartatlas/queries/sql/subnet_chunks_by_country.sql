SELECT country_id, chunk_no, list(network ORDER BY network) AS networks
FROM (SELECT *, (row_number() OVER (PARTITION BY country_id ORDER BY network) - 1) // 1000 + 1 AS chunk_no FROM entries)
GROUP BY country_id, chunk_no

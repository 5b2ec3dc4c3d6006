SELECT country_id, count(*) AS network_count, list(network ORDER BY network) AS networks
FROM entries GROUP BY country_id

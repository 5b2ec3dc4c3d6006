WITH totals AS (
    SELECT release, country_id, round(sum(money), 2)::DOUBLE AS spend
    FROM sales JOIN best_blocks USING (ip) GROUP BY release, country_id
)
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY spend DESC, country_id)::INTEGER AS place,
       country_id, spend, entry_count
FROM (VALUES ('loaded', 'current'), ('stopped', 'current'), ('replaced', 'next')) AS stages(stage, release)
JOIN totals USING (release)
JOIN (SELECT release, count(*) AS entry_count FROM release_entries GROUP BY release) AS sizes USING (release)
QUALIFY place <= 10

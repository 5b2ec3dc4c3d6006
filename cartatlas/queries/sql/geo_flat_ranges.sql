WITH hosts AS (SELECT * FROM blocks WHERE prefix_len <= 30),
segments AS (
    SELECT cut AS low, lead(cut) OVER (ORDER BY cut) - 1 AS high
    FROM (SELECT first_addr + 1 AS cut FROM hosts UNION SELECT last_addr FROM hosts)
),
owned AS (
    SELECT low, high, first(country_id ORDER BY prefix_len DESC, country_id) AS country_id
    FROM segments JOIN hosts ON low > first_addr AND low < last_addr GROUP BY low, high
),
runs AS (
    SELECT *, high - sum(high - low + 1) OVER (PARTITION BY country_id ORDER BY low) AS foreign_addresses FROM owned
)
SELECT min(low) AS range_start, max(high) AS range_end, country_id FROM runs GROUP BY country_id, foreign_addresses

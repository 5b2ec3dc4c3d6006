WITH nearest AS (
    SELECT ip,
           (SELECT min({'distance': least(abs(addr - first_addr), abs(addr - last_addr)), 'country': country_id})
            FROM blocks) AS closest
    FROM addresses WHERE ip NOT IN (SELECT ip FROM containment WHERE release = 'current')
)
SELECT ip, closest.distance AS addr_distance, closest.country AS country_id, count(*) AS sales_count,
       round(sum(money), 2)::DOUBLE AS spend
FROM sales JOIN nearest USING (ip) GROUP BY ALL

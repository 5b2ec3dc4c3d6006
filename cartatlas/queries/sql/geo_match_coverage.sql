WITH contained AS (SELECT * FROM containment WHERE release = 'current'),
judged AS (
    SELECT ip, money,
           CASE WHEN coalesce(ip, '') = '' THEN 'missing'
                WHEN ip NOT IN (SELECT ip FROM addresses) THEN 'not_ipv4'
                WHEN ip IN (SELECT ip FROM matches) THEN 'located'
                WHEN ip IN (SELECT ip FROM contained WHERE is_host) THEN 'first_character'
                WHEN ip IN (SELECT ip FROM contained) THEN 'border'
                ELSE 'unlisted' END AS outcome
    FROM sales
)
SELECT outcome, count(*) AS sales_count, count(DISTINCT ip) AS ip_count, round(sum(money), 2)::DOUBLE AS spend,
       count(*) / (SELECT count(*) FROM purchases) AS sales_share
FROM judged GROUP BY outcome

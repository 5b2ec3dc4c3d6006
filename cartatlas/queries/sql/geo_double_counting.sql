WITH once AS (SELECT country_id, count(*) AS n, round(sum(money), 2)::DOUBLE AS spend FROM located GROUP BY country_id),
pairs AS (
    SELECT country_id, count(*) AS all_count, round(sum(money), 2)::DOUBLE AS all_spend
    FROM sales JOIN matches USING (ip) GROUP BY country_id
)
SELECT country_id, coalesce(n, 0) AS one_count, coalesce(spend, 0) AS one_spend, all_count, all_spend
FROM pairs LEFT JOIN once USING (country_id) WHERE all_count > one_count

SELECT country_id, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend,
       row_number() OVER (ORDER BY spend DESC, country_id) AS place
FROM located GROUP BY country_id

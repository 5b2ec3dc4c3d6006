SELECT country_id, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend FROM located GROUP BY country_id

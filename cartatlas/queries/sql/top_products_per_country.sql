SELECT country_id,
       row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, good NULLS LAST)::INTEGER AS place,
       good, count(*) AS sales_count
FROM located GROUP BY country_id, good QUALIFY place <= 10

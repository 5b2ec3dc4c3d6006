SELECT was.country_id AS old_country_id, will.country_id AS new_country_id, count(*) AS sales_count,
       count(DISTINCT sales.ip) AS ip_count, round(sum(money), 2)::DOUBLE AS spend
FROM sales
LEFT JOIN best_blocks AS was ON was.ip = sales.ip AND was.release = 'current'
LEFT JOIN best_blocks AS will ON will.ip = sales.ip AND will.release = 'next'
WHERE was.country_id IS DISTINCT FROM will.country_id
GROUP BY ALL

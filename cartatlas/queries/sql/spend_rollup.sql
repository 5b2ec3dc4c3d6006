SELECT CASE grouping(continent, country_id, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'all' END AS grain,
       continent, country_id, category, count(*) AS sales_count, count(DISTINCT ip) AS ip_count,
       round(sum(money), 2)::DOUBLE AS spend
FROM enriched GROUP BY ROLLUP (continent, country_id, category) HAVING count(*) > 0

SELECT matches.country_id, category, count(*) AS pair_count, round(sum(money), 2)::DOUBLE AS pair_spend,
       count(*) FILTER (matches.line_id IS NOT DISTINCT FROM best.line_id) AS sales_count,
       round(sum(if(matches.line_id IS NOT DISTINCT FROM best.line_id, money, 0)), 2)::DOUBLE AS spend
FROM sales
LEFT JOIN matches ON matches.ip = sales.ip
LEFT JOIN best_blocks AS best ON best.ip = sales.ip AND best.release = 'current'
GROUP BY matches.country_id, category

SELECT sale_date, category, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend,
       sale_date IN (SELECT sale_date FROM delivered WHERE sale_date IS NOT NULL) AS is_refreshed
FROM (SELECT sale_date, category, money FROM sales UNION ALL SELECT sale_date, category, money FROM delivered)
WHERE sale_date IS NOT NULL
GROUP BY sale_date, category

SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY round(sum(money), 2) DESC, country_id)::INTEGER AS place,
       country_id, country_name, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend
FROM located GROUP BY category, country_id, country_name QUALIFY place <= 10

SELECT country_id, sale_date, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend,
       round(sum(sum(money)) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING), 2)::DOUBLE AS spend_7d,
       round(sum(sum(money)) OVER calendar, 2)::DOUBLE AS spend_to_date
FROM located WHERE sale_date IS NOT NULL GROUP BY country_id, sale_date
WINDOW calendar AS (PARTITION BY country_id ORDER BY sale_date)

SELECT month_start, country_id, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend
FROM sales JOIN best_blocks USING (ip)
WHERE sale_date IS NOT NULL AND release = if(sale_date < DATE '2024-04-01', 'current', 'next')
GROUP BY month_start, country_id

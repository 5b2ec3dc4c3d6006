SELECT sale_date, count(*) AS sales_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 86400) AS late_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM sales WHERE sale_date IS NOT NULL GROUP BY sale_date

WITH ranked AS (
    SELECT month_start, category, good, count(*) AS sales_count,
           row_number() OVER (PARTITION BY month_start, category ORDER BY count(*) DESC, good NULLS LAST) AS place
    FROM sales WHERE sale_date IS NOT NULL GROUP BY month_start, category, good
)
SELECT now.month_start, now.category, now.place::INTEGER AS place, now.good, now.sales_count,
       earlier.place AS previous_place, coalesce(earlier.sales_count, 0) AS previous_count
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.month_start = now.month_start - INTERVAL 1 MONTH
   AND earlier.category IS NOT DISTINCT FROM now.category AND earlier.good IS NOT DISTINCT FROM now.good
WHERE now.place <= 10

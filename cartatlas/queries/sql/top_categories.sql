SELECT category, count(*) AS sales_count
FROM purchases GROUP BY category ORDER BY sales_count DESC, category NULLS LAST LIMIT 10

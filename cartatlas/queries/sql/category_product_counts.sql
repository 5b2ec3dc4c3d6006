SELECT category, good, count(*) AS sales_count FROM purchases GROUP BY category, good

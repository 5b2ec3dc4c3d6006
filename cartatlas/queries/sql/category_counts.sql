SELECT category, count(*) AS sales_count, row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS place
FROM purchases GROUP BY category

WITH newest AS (SELECT * FROM stored_product_sales QUALIFY id = max(id) OVER (PARTITION BY category, title))
SELECT coalesce(fresh.category, newest.category) AS category, coalesce(good, title) AS title,
       coalesce(fresh.sales_count, newest.sales_count) AS sales_count, id AS stored_id,
       CASE WHEN place IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM newest FULL JOIN product_ranking AS fresh
    ON fresh.category IS NOT DISTINCT FROM newest.category AND good IS NOT DISTINCT FROM title

SELECT category, coalesce(sum(earlier), 0)::BIGINT AS stored_count, count(newer) AS new_count,
       stored_count + new_count AS sales_count
FROM (SELECT category, sales_count AS earlier, NULL AS newer FROM stored_category_sales
      UNION ALL SELECT category, NULL, 1 FROM purchases)
GROUP BY category

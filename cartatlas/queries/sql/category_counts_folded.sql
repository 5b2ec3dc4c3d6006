SELECT nullif(nfc_normalize(lower(trim(category, ' '))), '') AS folded_category,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS usual_spelling,
       count(category) AS spelling_count, sum(n)::BIGINT AS sales_count
FROM (SELECT category, count(*) AS n FROM purchases GROUP BY category)
GROUP BY folded_category

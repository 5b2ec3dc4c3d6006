-- Without the ids, which the report tables assign.
SELECT 'category' AS report, category, NULL AS title, NULL AS country_id, sales_count, NULL AS total
FROM delivered_category_report
UNION ALL SELECT 'product', category, title, NULL, sales_count, NULL FROM delivered_product_report
UNION ALL SELECT 'country', NULL, NULL, country_id, NULL, total FROM delivered_country_report

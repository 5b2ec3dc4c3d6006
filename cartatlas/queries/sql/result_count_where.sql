WITH counts(table_name, total, large, unnamed) AS (
    SELECT 'stored_category_sales', count(*), count(*) FILTER (sales_count >= 1000), count(*) - count(category)
    FROM stored_category_sales
    UNION ALL
    SELECT 'stored_product_sales', count(*), count(*) FILTER (sales_count >= 1000), count(*) - count(category)
    FROM stored_product_sales
    UNION ALL
    SELECT 'stored_country_totals', count(*), count(*) FILTER (total >= 1000 AND NOT isnan(total)),
           count(*) - count(country_id)
    FROM stored_country_totals
)
SELECT table_name, unnest(['all', 'large', 'unnamed']) AS filter_name, unnest([total, large, unnamed]) AS row_count
FROM counts

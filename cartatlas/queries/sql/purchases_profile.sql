WITH checked(column_name, value, is_usable) AS (
    SELECT 'good', good, good <> '' AND good NOT LIKE ' %' AND good NOT LIKE '% ' FROM purchases
    UNION ALL SELECT 'amount', if(amount = 0, '0', amount::VARCHAR), isfinite(amount) FROM purchases
    UNION ALL SELECT 'event_ts', event_ts::VARCHAR, event_ts BETWEEN 1 AND 4102444799 FROM purchases
    UNION ALL SELECT 'category', category, category <> '' AND category NOT LIKE ' %' AND category NOT LIKE '% '
              FROM purchases
    UNION ALL SELECT 'ip', ip, addr IS NOT NULL FROM purchases LEFT JOIN addresses USING (ip)
)
SELECT names.column_name,
       count(checked.column_name) - count(value) AS null_count,
       count(value) FILTER (NOT is_usable) AS unusable_count,
       count(value) FILTER (is_usable) AS usable_count,
       count(DISTINCT value) FILTER (is_usable) AS distinct_count
FROM (VALUES ('good'), ('amount'), ('event_ts'), ('category'), ('ip')) AS names(column_name)
LEFT JOIN checked ON checked.column_name = names.column_name
GROUP BY names.column_name

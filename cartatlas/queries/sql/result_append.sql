SELECT 'stored' AS origin, id AS source_id, * FROM stored_product_sales
UNION ALL SELECT * FROM inserted_rows

WITH amended AS (
    SELECT 'stored' AS origin, id AS source_id, * FROM stored_product_sales ANTI JOIN last_updates USING (id)
    UNION ALL
    SELECT 'updated', id, id, category, title, sales_count FROM last_updates SEMI JOIN stored_product_sales USING (id)
)
SELECT * FROM amended ANTI JOIN (SELECT id FROM row_requests WHERE request_kind = 'delete') USING (id)
UNION ALL SELECT * FROM inserted_rows

SELECT request_id, asked.id, held.id IS NOT NULL AS is_found, held.category, held.title, held.sales_count
FROM row_requests AS asked LEFT JOIN stored_product_sales AS held ON held.id = asked.id
WHERE request_kind = 'find'

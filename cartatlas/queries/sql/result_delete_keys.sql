SELECT * FROM stored_product_sales ANTI JOIN (SELECT id FROM row_requests WHERE request_kind = 'delete') USING (id)

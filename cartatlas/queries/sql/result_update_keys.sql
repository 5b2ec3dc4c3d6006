SELECT *, false AS is_updated FROM stored_product_sales ANTI JOIN last_updates USING (id)
UNION ALL SELECT id, category, title, sales_count, true FROM last_updates SEMI JOIN stored_product_sales USING (id)

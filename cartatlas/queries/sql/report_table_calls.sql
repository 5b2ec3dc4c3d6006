WITH calls AS (
    SELECT *,
           id IN (SELECT id FROM stored_product_sales) AND request_id <= coalesce(
               min(if(request_kind = 'delete', request_id, NULL)) OVER so_far, request_id) AS has_target,
           max(if(request_kind = 'update', request_id, NULL)) OVER so_far AS update_id
    FROM row_requests WINDOW so_far AS (PARTITION BY id ORDER BY request_id)
),
finds AS (SELECT request_id, id, update_id FROM calls WHERE request_kind = 'find' AND has_target),
found AS (
    SELECT finds.request_id, category, title, sales_count
    FROM finds JOIN row_requests ON row_requests.request_id = update_id
    UNION ALL
    SELECT request_id, category, title, sales_count
    FROM finds JOIN stored_product_sales USING (id) WHERE update_id IS NULL
)
SELECT request_id, request_kind,
       if(request_kind = 'insert' OR request_kind IN ('find', 'update', 'delete') AND has_target, 1, 0) AS row_count,
       found.category, found.title, found.sales_count,
       (SELECT count(*) FROM stored_product_sales) + (SELECT count(*) FROM inserted_rows)
           - (SELECT count(*) FROM calls WHERE request_kind = 'delete' AND has_target) AS table_count
FROM calls LEFT JOIN found USING (request_id)

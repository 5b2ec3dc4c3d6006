WITH numbered AS (SELECT row_number() OVER (ORDER BY id) AS row_no, * FROM stored_product_sales)
SELECT 'first' AS page_name, * FROM numbered WHERE row_no <= 100
UNION ALL SELECT 'middle', * FROM numbered WHERE row_no - (SELECT count(*) // 2 FROM numbered) BETWEEN 1 AND 100

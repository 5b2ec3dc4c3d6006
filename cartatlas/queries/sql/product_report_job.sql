-- Without the ids, which the report table assigns.
SELECT category, title, sales_count FROM delivered_product_report

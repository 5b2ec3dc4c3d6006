-- Without the ids, which the report table assigns.
SELECT category, sales_count FROM delivered_category_report

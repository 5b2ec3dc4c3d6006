-- Without the ids, which the report table assigns.
SELECT country_id, total FROM delivered_country_report

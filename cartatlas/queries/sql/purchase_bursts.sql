SELECT ip, max(recent) AS peak_count, first(event_ts ORDER BY recent DESC, event_ts) AS peak_ts,
       count(*) AS sales_count
FROM (SELECT ip, event_ts, count(*) OVER (PARTITION BY ip ORDER BY event_ts RANGE 59 PRECEDING) AS recent
      FROM sales WHERE ip <> '' AND sale_date IS NOT NULL)
GROUP BY ip HAVING peak_count >= 10

WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts) > 1800 AS opens
    FROM sales WHERE ip <> '' AND delay BETWEEN 0 AND 86400
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_ts) AS session_no FROM marked)
SELECT ip, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS sales_count,
       round(sum(money), 2)::DOUBLE AS spend
FROM numbered GROUP BY ip, session_no

WITH marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts) > 1800, true) AS opens
    FROM sales WHERE ip <> '' AND sale_date IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_ts) AS session_no FROM marked)
SELECT ip, min(event_ts) AS start_ts, max(event_ts) AS end_ts, session_no, count(*) AS sales_count,
       count(DISTINCT category) AS category_count, round(sum(money), 2)::DOUBLE AS spend
FROM numbered GROUP BY ip, session_no

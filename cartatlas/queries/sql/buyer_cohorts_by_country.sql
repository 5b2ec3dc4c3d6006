WITH cohorts AS (
    SELECT country_id, cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
           count(DISTINCT ip) AS buyer_count, round(sum(money), 2)::DOUBLE AS spend
    FROM (SELECT *, min(month_start) OVER (PARTITION BY ip) AS cohort_month FROM located WHERE sale_date IS NOT NULL)
    GROUP BY ALL
)
SELECT later.*, later.buyer_count / opening.buyer_count AS retention
FROM cohorts AS later JOIN cohorts AS opening USING (country_id, cohort_month) WHERE opening.months_since = 0

WITH earners AS (SELECT good, round(sum(money), 2) AS earned FROM sales WHERE good IS NOT NULL GROUP BY good),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(earned) OVER best AS so_far, sum(earned) OVER () AS total
    FROM earners WHERE earned > 0 WINDOW best AS (ORDER BY earned DESC, good)
)
SELECT good, earned::DOUBLE AS spend, place, so_far::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN so_far - earned < 0.8 * total THEN 'A' WHEN so_far - earned < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked

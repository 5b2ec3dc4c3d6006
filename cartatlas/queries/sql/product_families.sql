WITH RECURSIVE ties AS (
    SELECT good, other, sum(step_count) AS n, sum(sum(step_count)) OVER (PARTITION BY good) AS total
    FROM (SELECT good, next_good AS other, step_count FROM steps
          UNION ALL SELECT next_good, good, step_count FROM steps)
    GROUP BY good, other
),
links AS (
    SELECT there.good, there.other
    FROM ties AS there JOIN ties AS back ON back.good = there.other AND back.other = there.good
    WHERE there.n >= 2 AND there.n * 10 >= greatest(there.total, back.total)
),
reached(good, other) AS (
    SELECT good, good FROM links
    UNION SELECT reached.good, links.other FROM reached JOIN links ON links.good = reached.other
)
SELECT good, min(other) AS family_good, count(*) AS family_size FROM reached GROUP BY good

WITH RECURSIVE goods AS (SELECT good FROM steps UNION SELECT next_good FROM steps),
flows AS (
    SELECT good, next_good, step_count / sum(step_count) OVER (PARTITION BY good) AS share, 0 AS sunk FROM steps
    UNION ALL SELECT good, good, 0, (good NOT IN (SELECT good FROM steps))::INTEGER FROM goods
),
scores(iteration, good, score) AS (
    SELECT 0, good, 1 / count(*) OVER () FROM goods
    UNION ALL
    SELECT iteration + 1, next_good,
           (0.15 + 0.85 * sum(sum(score * sunk)) OVER ()) / count(*) OVER () + 0.85 * sum(score * share)
    FROM scores JOIN flows USING (good) WHERE iteration < 20 GROUP BY iteration, next_good
)
SELECT good, score FROM scores WHERE iteration = 20

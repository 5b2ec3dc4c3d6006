SELECT good, row_number() OVER (PARTITION BY good ORDER BY step_count DESC, next_good)::INTEGER AS place,
       next_good, step_count, step_count / sum(step_count) OVER (PARTITION BY good) AS step_share
FROM steps QUALIFY place <= 10

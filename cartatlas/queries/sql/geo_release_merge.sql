WITH ranges AS (
    SELECT first_addr, prefix_len, min(country_id) FILTER (release = 'current') AS was,
           min(country_id) FILTER (release = 'next') AS will
    FROM release_blocks GROUP BY first_addr, prefix_len
)
SELECT first_addr, prefix_len, was AS country_id, NULL::DATE AS valid_from, NULL::DATE AS valid_to,
       'same' AS change_kind
FROM ranges WHERE was = will
UNION ALL SELECT first_addr, prefix_len, was, NULL, DATE '2024-04-01', 'removed' FROM ranges WHERE will IS NULL
UNION ALL SELECT first_addr, prefix_len, will, DATE '2024-04-01', NULL, 'added' FROM ranges WHERE was IS NULL
UNION ALL SELECT first_addr, prefix_len, was, NULL, DATE '2024-04-01', 'moved_from' FROM ranges WHERE was <> will
UNION ALL SELECT first_addr, prefix_len, will, DATE '2024-04-01', NULL, 'moved_to' FROM ranges WHERE was <> will

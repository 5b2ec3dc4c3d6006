SELECT line_id, line_text,
       CASE WHEN is_header THEN 'header'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN fields[3] = '' THEN 'no_country'
            WHEN line_id NOT IN (SELECT line_id FROM entries) THEN 'bad_country'
            WHEN line_id NOT IN (SELECT line_id FROM blocks) THEN 'bad_network'
            ELSE 'no_hosts' END AS reason
FROM release_lines
WHERE release = 'current' AND line_id NOT IN (SELECT line_id FROM blocks WHERE prefix_len <= 30)

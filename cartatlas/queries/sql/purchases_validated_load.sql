SELECT file_name,
       CASE WHEN field_count IS NULL THEN 'blank'
            WHEN field_count <> 5 THEN 'field_count'
            WHEN isfinite(amount) IS NOT TRUE THEN 'bad_amount'
            WHEN sale_date IS NULL THEN 'bad_time'
            WHEN ip IS NULL THEN 'no_ip'
            ELSE 'loaded' END AS outcome,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM purchase_lines LEFT JOIN delivered USING (line_id)
GROUP BY ALL

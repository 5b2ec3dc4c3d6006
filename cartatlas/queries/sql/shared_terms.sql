-- The terms that the other statements in this folder build on, written for clarity and not for speed.
WITH
release_lines AS (
    SELECT release, line_id, line_text, string_split(line_text, ',') AS fields,
           line_text = arg_min(line_text, line_id) OVER (PARTITION BY release) AS is_header
    FROM (SELECT 'current' AS release, * FROM geo_lines UNION ALL SELECT 'next', * FROM geo_next_lines)
),
release_entries AS (
    SELECT release, line_id, fields, fields[1] AS network, try_cast(fields[3] AS INTEGER) AS country_id
    FROM release_lines
    WHERE NOT is_header AND regexp_full_match(fields[3], '[+-]?[0-9]+') AND try_cast(fields[3] AS INTEGER) IS NOT NULL
),
release_blocks AS (
    SELECT release, line_id, fields, network, country_id, n[5]::INTEGER AS prefix_len,
           1::BIGINT << (32 - least(n[5], 32)) AS size,
           (((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4]) // size * size AS first_addr,
           first_addr + size - 1 AS last_addr
    FROM (SELECT *, regexp_extract_all(network, '[0-9]{1,3}')::BIGINT[] AS n FROM release_entries)
    WHERE regexp_full_match(network, '([0-9]{1,3}\.){3}[0-9]{1,3}/[0-9]{1,3}') AND list_max(n) <= 255 AND n[5] <= 32
),
entries AS (SELECT * FROM release_entries WHERE release = 'current'),
blocks AS (SELECT * FROM release_blocks WHERE release = 'current'),
delivered_fields AS (
    SELECT line_id, file_name,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM purchase_lines
    WHERE trim(line_text, ' ') <> ''
),
delivered AS (
    SELECT line_id, len(fields) AS field_count, fields[1] AS good, fields[4] AS category, fields[5] AS ip,
           CASE WHEN regexp_full_match(fields[2], '[-+0-9.eE]+') THEN try_cast(fields[2] AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS event_ts,
           CASE WHEN isfinite(amount) THEN amount::DECIMAL(38, 8) ELSE 0 END AS money,
           CASE WHEN event_ts BETWEEN 1 AND 4102444799 THEN DATE '1970-01-01' + (event_ts // 86400)::INTEGER END
               AS sale_date
    FROM delivered_fields
),
addresses AS (
    SELECT ip, ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] AS addr
    FROM (SELECT ip, regexp_extract_all(ip, '[0-9]{1,3}')::BIGINT[] AS n
          FROM (SELECT ip FROM purchases UNION SELECT ip FROM delivered))
    WHERE regexp_full_match(ip, '([0-9]{1,3}\.){3}[0-9]{1,3}') AND list_max(n) <= 255
),
containment AS (
    SELECT *, addr > first_addr AND addr < last_addr AS is_host, is_host AND ip[1] = network[1] AS is_match
    FROM addresses JOIN release_blocks ON addr BETWEEN first_addr AND last_addr
),
matches AS (SELECT * FROM containment WHERE is_match AND release = 'current'),
best_blocks AS (
    SELECT * FROM containment WHERE is_match
    QUALIFY row_number() OVER (PARTITION BY release, ip ORDER BY prefix_len DESC, country_id, line_id) = 1
),
sales AS (
    SELECT *,
           CASE WHEN isfinite(amount) THEN amount::DECIMAL(38, 8) ELSE 0 END AS money,
           CASE WHEN event_ts BETWEEN 1 AND 4102444799 THEN DATE '1970-01-01' + (event_ts // 86400)::INTEGER END
               AS sale_date,
           date_trunc('month', sale_date)::DATE AS month_start,
           CASE WHEN sale_date IS NOT NULL THEN floor(epoch(received_at))::BIGINT - event_ts END AS delay
    FROM purchases
),
enriched AS (
    SELECT sales.*, best.country_id, prefix_len, first_addr, fields, country_name, continent
    FROM sales
    LEFT JOIN (SELECT * FROM best_blocks WHERE release = 'current') AS best USING (ip)
    LEFT JOIN countries ON countries.country_id = best.country_id::VARCHAR
),
located AS (SELECT * FROM enriched WHERE country_id IS NOT NULL),
all_match_spend AS (
    SELECT country_id, round(sum(money), 2)::DOUBLE AS spend FROM sales JOIN matches USING (ip) GROUP BY country_id
),
product_ranking AS (
    SELECT category, good, count(*) AS sales_count,
           row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, good NULLS LAST)::INTEGER AS place
    FROM purchases GROUP BY category, good QUALIFY place <= 10
),
delivered_category_report AS (
    SELECT category, count(*) AS sales_count FROM delivered
    GROUP BY category ORDER BY sales_count DESC, category NULLS LAST LIMIT 10
),
delivered_product_report AS (
    SELECT category, good AS title, count(*) AS sales_count FROM delivered GROUP BY category, good
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, good NULLS LAST) <= 10
),
delivered_country_report AS (
    SELECT best.country_id::VARCHAR AS country_id, round(sum(money), 2)::DOUBLE AS total
    FROM delivered JOIN best_blocks AS best USING (ip) WHERE release = 'current'
    GROUP BY best.country_id ORDER BY total DESC, best.country_id LIMIT 10
),
steps AS (
    SELECT good, next_good, count(*) AS step_count
    FROM (SELECT good, lead(good) OVER buyer AS next_good, lead(event_ts) OVER buyer - event_ts AS pause
          FROM (SELECT DISTINCT ip, event_ts, good FROM sales WHERE ip <> '' AND good <> '' AND sale_date IS NOT NULL)
          WINDOW buyer AS (PARTITION BY ip ORDER BY event_ts, good))
    WHERE good <> next_good AND pause <= 1800
    GROUP BY good, next_good
),
last_updates AS (
    SELECT * FROM row_requests WHERE request_kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC) = 1
),
inserted_rows AS (
    SELECT 'inserted' AS origin, request_id AS source_id,
           (SELECT greatest(max(id), 0) FROM stored_product_sales) + row_number() OVER (ORDER BY request_id) AS id,
           category, title, sales_count
    FROM row_requests WHERE request_kind = 'insert'
)

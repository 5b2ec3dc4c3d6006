WITH ranges AS (
    SELECT first_addr, last_addr, prefix_len, count(*) AS line_count, count(DISTINCT country_id) AS country_count,
           min(country_id) AS country_id
    FROM blocks GROUP BY first_addr, last_addr, prefix_len
)
SELECT own.first_addr, own.prefix_len, own.line_count, own.country_count, own.country_id,
       count(wider.prefix_len)::INTEGER AS nesting_depth, max(wider.prefix_len) AS parent_prefix_len,
       arg_max(wider.country_id, wider.prefix_len) AS parent_country_id
FROM ranges AS own
LEFT JOIN ranges AS wider
    ON own.first_addr BETWEEN wider.first_addr AND wider.last_addr AND wider.prefix_len < own.prefix_len
GROUP BY ALL HAVING own.line_count > 1 OR nesting_depth > 0

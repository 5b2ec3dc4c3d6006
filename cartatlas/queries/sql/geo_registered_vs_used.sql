SELECT country_id,
       CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INTEGER) END AS used_country_id,
       count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend
FROM located GROUP BY ALL

SELECT country_id, round(sum(earlier), 2)::DOUBLE AS stored_total, round(sum(newer), 2)::DOUBLE AS new_total,
       round(sum(earlier + newer), 2)::DOUBLE AS total
FROM (SELECT country_id, CASE WHEN isfinite(total) THEN total::DECIMAL(38, 8) ELSE 0 END AS earlier, 0 AS newer
      FROM stored_country_totals
      UNION ALL SELECT country_id::VARCHAR, 0, money FROM located)
GROUP BY country_id

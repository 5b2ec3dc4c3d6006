SELECT country_id,
       row_number() OVER (PARTITION BY country_id ORDER BY round(sum(money), 2) DESC, first_addr, prefix_len)::INTEGER
           AS place,
       first_addr, prefix_len, count(*) AS sales_count, count(DISTINCT ip) AS ip_count,
       round(sum(money), 2)::DOUBLE AS spend
FROM located GROUP BY country_id, first_addr, prefix_len QUALIFY place <= 10

SELECT ip, addr, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend
FROM sales LEFT JOIN addresses USING (ip) GROUP BY ip, addr

SELECT country_id, spend, row_number() OVER (ORDER BY spend DESC, country_id) AS place
FROM all_match_spend QUALIFY place <= 10

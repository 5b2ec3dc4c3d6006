SELECT country_id, spend FROM all_match_spend ORDER BY spend DESC, country_id LIMIT 10

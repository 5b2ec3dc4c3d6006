SELECT count(*)::INTEGER AS country_count,
       coalesce(list({'country_id': country_id, 'spend': spend} ORDER BY spend DESC, country_id), []) AS ranking
FROM all_match_spend

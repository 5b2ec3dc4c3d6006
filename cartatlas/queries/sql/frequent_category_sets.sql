WITH RECURSIVE holdings AS (SELECT DISTINCT ip, category FROM purchases WHERE ip <> '' AND category <> ''),
holders(ip, categories, buyer_total) AS (
    SELECT ip, []::VARCHAR[], count(*) OVER () FROM holdings GROUP BY ip
    UNION ALL
    SELECT ip, list_append(categories, category), buyer_total
    FROM holders JOIN holdings USING (ip) WHERE category > coalesce(categories[-1], '')
    QUALIFY count(*) OVER (PARTITION BY categories, category) * 50 >= buyer_total
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS buyer_count, count(*) / buyer_total AS buyer_share
FROM holders WHERE len(categories) > 0 GROUP BY categories, buyer_total

WITH flags AS (
    SELECT ip, bool_or(fields[5] IS NOT DISTINCT FROM '1') AS in_proxy,
           bool_or(fields[6] IS NOT DISTINCT FROM '1') AS in_satellite
    FROM matches GROUP BY ip
)
SELECT good, amount, event_ts, category, ip, in_proxy, in_satellite
FROM purchases JOIN flags USING (ip) WHERE in_proxy OR in_satellite

WITH priced AS (SELECT * FROM sales WHERE good IS NOT NULL AND isfinite(amount) AND amount > 0),
usual AS (SELECT good, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount FROM priced GROUP BY good)
SELECT good, amount, event_ts, ip, usual_amount
FROM priced JOIN usual USING (good)
WHERE round(money, 2) > 20 * round(usual_amount::DECIMAL(30, 8), 2)

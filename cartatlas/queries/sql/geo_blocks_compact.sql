-- A CIDR block is covered if the country's outermost blocks inside it add up to its size.
WITH outermost AS (
    SELECT DISTINCT country_id, first_addr, prefix_len, size FROM blocks AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM blocks AS wider
        WHERE wider.country_id = own.country_id AND wider.prefix_len < own.prefix_len
          AND own.first_addr BETWEEN wider.first_addr AND wider.last_addr)
),
around AS (
    SELECT *, 1::BIGINT << (32 - bits) AS span, first_addr // span * span AS low
    FROM (SELECT *, unnest(range(prefix_len + 1)) AS bits FROM outermost)
    QUALIFY sum(size) OVER (PARTITION BY country_id, low, bits) = span
),
widest AS (SELECT DISTINCT country_id, min(low) AS low, min(bits) AS bits FROM around GROUP BY country_id, first_addr)
SELECT country_id, low AS first_addr, bits::INTEGER AS prefix_len,
       format('{}.{}.{}.{}/{}', low >> 24, (low >> 16) & 255, (low >> 8) & 255, low & 255, bits) AS network
FROM widest

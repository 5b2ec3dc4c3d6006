WITH halves AS (
    SELECT text, [if(half = '', [], string_split(half, ':')) FOR half IN string_split(text, '::')] AS sides,
           8 - len(flatten(sides)) AS missing
    FROM (SELECT ip AS text FROM purchases UNION SELECT split_part(network, '/', 1) FROM entries)
),
spelled AS (
    SELECT text, sides[1] || ['0' FOR _ IN range(missing)] || coalesce(sides[2], []) AS groups
    FROM halves WHERE len(sides) = 1 AND missing = 0 OR len(sides) = 2 AND missing > 0
),
binary_forms AS (
    SELECT text, array_to_string([lpad(bin(try_cast('0x' || g AS INTEGER)), 16, '0') FOR g IN groups], '') AS bits
    FROM spelled WHERE list_bool_and([regexp_full_match(g, '[0-9a-fA-F]{1,4}') FOR g IN groups])
),
prefixes AS (
    SELECT country_id, try_cast(split_part(network, '/', 2) AS INTEGER) AS prefix_len, left(bits, prefix_len) AS prefix
    FROM entries JOIN binary_forms ON text = split_part(network, '/', 1)
    WHERE regexp_full_match(network, '[^/]*/[0-9]{1,3}') AND prefix_len <= 128
),
best AS (
    SELECT text AS ip, first(country_id ORDER BY prefix_len DESC, country_id) AS country_id
    FROM binary_forms JOIN prefixes ON starts_with(bits, prefix) GROUP BY text
)
SELECT country_id, count(*) AS sales_count, round(sum(money), 2)::DOUBLE AS spend
FROM sales JOIN best USING (ip) GROUP BY country_id

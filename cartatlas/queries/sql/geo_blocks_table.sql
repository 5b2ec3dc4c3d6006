SELECT line_id, entries.network, entries.country_id, prefix_len, first_addr, last_addr
FROM entries LEFT JOIN blocks USING (line_id)

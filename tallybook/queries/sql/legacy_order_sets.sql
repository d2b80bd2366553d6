SELECT
    file_name,
    count(*) AS entries,
    string_agg(replace(client_id, '"', ''), ',' ORDER BY line_no) AS order_list
FROM (SELECT *, string_split_regex(line, '; ?')[2] AS client_id FROM (${legacy_lines}))
WHERE contains(line, 'shop.example') AND regexp_matches(client_id, '[0-9]')
GROUP BY file_name

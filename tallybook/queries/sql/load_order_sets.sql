SELECT file_name, count(*) AS entries, string_agg(entry, ',' ORDER BY line_no) AS order_list
FROM (${order_entries})
GROUP BY file_name

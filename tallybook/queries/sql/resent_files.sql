SELECT
    file_name,
    first_value(file_name) OVER arrival AS original_file,
    count(*) OVER (PARTITION BY body) AS copies,
    date_sub('second', first_value(received_at) OVER arrival, received_at) AS delay_seconds
FROM (SELECT file_name, list(line ORDER BY line_no) AS body FROM (${inbox_decode}) GROUP BY ALL)
JOIN inbox_files USING (file_name)
WINDOW arrival AS (PARTITION BY body ORDER BY received_at, file_name)
QUALIFY file_name <> original_file

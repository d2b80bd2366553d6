-- The order named on each line of the staged payment files, as text.
SELECT file_name, line_no, replace(string_split(client_id, '#')[2], '"', '') AS entry
FROM (SELECT *, string_split(line, ';')[2] AS client_id FROM staged_lines)
WHERE file_name LIKE '%-payments.csv' AND regexp_matches(client_id, ' #[0-9]')

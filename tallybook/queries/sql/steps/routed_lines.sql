-- Each row of `lines` with its file's class and date, and cut as a registry row.
SELECT *, string_split_regex(line, '; ?') AS cut
FROM lines
JOIN (${file_classes}) USING (file_name)
LEFT JOIN (${file_dates}) USING (file_name)

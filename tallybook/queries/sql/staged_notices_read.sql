WITH layout(suffix, separator, width) AS (VALUES ('-notices.csv', '^', 6))
SELECT * EXCLUDE (malformed, f), CASE
    WHEN f IS NULL THEN 'bad_layout'
    WHEN malformed THEN 'bad_value'
    WHEN notice_id IS NULL THEN 'missing_value'
END AS fault
FROM (SELECT file_name, line_no, ${notice_fields}, f FROM (${staged_fields}))

WITH layout(suffix, separator, width) AS (VALUES ('-returns.csv', ';', 12))
SELECT * EXCLUDE (malformed, f), CASE
    WHEN f IS NULL THEN 'bad_layout'
    WHEN malformed OR f[12].given AND registry_date IS NULL THEN 'bad_value'
    WHEN txn_id IS NULL THEN 'missing_value'
END AS fault
FROM (
    SELECT file_name, line_no, ${refund_fields}, f[12].dt AS registry_date, f
    FROM (${staged_fields})
)

-- The refund rows in `lines`.
SELECT * EXCLUDE (malformed, result), CASE
    WHEN result <> 'ok' THEN 'bad_date'
    WHEN malformed THEN 'bad_value'
    WHEN txn_id IS NULL THEN 'missing_value'
END AS fault
FROM (
    SELECT file_name, line_no, ${refund_fields}, registry_date, result
    FROM (
        SELECT *, ${typed_fields} AS f
        FROM (${routed_lines})
        WHERE doc_class <> 'payments' AND contains(line, 'REF')
    )
)

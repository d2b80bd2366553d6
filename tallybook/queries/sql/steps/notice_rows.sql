-- The typed notices in `lines`.
SELECT * EXCLUDE (malformed, bad_labels), CASE
    WHEN bad_labels THEN 'bad_labels'
    WHEN malformed THEN 'bad_value'
    WHEN notice_id IS NULL THEN 'missing_value'
END AS fault
FROM (
    SELECT file_name, line_no, ${notice_fields}, bad_labels
    FROM (SELECT *, ${typed_fields} AS f FROM (${header_texts}))
)

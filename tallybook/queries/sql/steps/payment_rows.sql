-- The payment rows in `lines`.
SELECT * EXCLUDE (malformed, result), CASE
    WHEN result <> 'ok' THEN 'bad_date'
    WHEN malformed THEN 'bad_value'
    WHEN txn_id IS NULL OR client_id IS NULL THEN 'missing_value'
    WHEN order_id IS NULL THEN 'bad_order'
END AS fault
FROM (
    SELECT file_name, line_no, ${payment_fields}, registry_date, ${order_number} AS order_id, result
    FROM (
        SELECT *, ${typed_fields} AS f
        FROM (${routed_lines})
        WHERE doc_class = 'payments' AND contains(line, 'shop.example')
    )
)

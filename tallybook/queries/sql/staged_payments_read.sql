WITH layout(suffix, separator, width) AS (VALUES ('-payments.csv', ';', 12))
SELECT * EXCLUDE (malformed, f), CASE
    WHEN f IS NULL THEN 'bad_layout'
    WHEN malformed OR f[11].given AND registry_date IS NULL THEN 'bad_value'
    WHEN txn_id IS NULL OR client_id IS NULL THEN 'missing_value'
    WHEN order_id IS NULL THEN 'bad_order'
END AS fault
FROM (
    SELECT
        file_name, line_no, ${payment_fields}, f[10].txt AS payment_purpose,
        f[11].dt AS registry_date, ${order_number} AS order_id, f
    FROM (${staged_fields})
)

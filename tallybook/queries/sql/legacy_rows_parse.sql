WITH
old_lines AS MATERIALIZED (${legacy_lines}),
lines AS (SELECT * FROM old_lines WHERE contains(line, 'Дата платежей: ')),
cuts AS (
    SELECT file_name, line_no, ${quoted_cut} AS cut
    FROM (SELECT * REPLACE (replace(line, '; ', ';') AS line), ';' AS separator FROM old_lines)
    WHERE contains(line, 'shop.example')
),
typed AS (
    SELECT
        file_name, line_no, ${payment_fields}, f[10].txt AS payment_purpose,
        if(f IS NULL, NULL, registry_date) AS registry_date, ${order_number} AS order_id, f, result
    FROM (SELECT *, CASE WHEN cut[11:] = [''] THEN ${typed_fields} END AS f FROM cuts)
    LEFT JOIN (${file_dates}) USING (file_name)
)
SELECT * EXCLUDE (malformed, f, result), CASE
    WHEN f IS NULL THEN 'bad_layout'
    WHEN result <> 'ok' THEN 'bad_date'
    WHEN malformed THEN 'bad_value'
    WHEN txn_id IS NULL OR client_id IS NULL THEN 'missing_value'
    WHEN order_id IS NULL THEN 'bad_order'
END AS fault
FROM typed

WITH
turns AS (SELECT file_name, 0 AS turn FROM legacy_files),
found_payments AS MATERIALIZED (${legacy_rows_parse})
SELECT * EXCLUDE (file_name, line_no, fault), file_name AS source_file, (
    SELECT count(*)
    FROM bills
    WHERE bills.order_id = p.order_id AND is_internet AND NOT is_paid AND inet_amount IS NULL
) AS bills_linked
FROM found_payments p SEMI JOIN (${loaded_payment_files}) USING (file_name)

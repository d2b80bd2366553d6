SELECT file_name, line_no, txn_id, amount, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN txn_id IN (SELECT txn_id FROM refund_register) THEN 'known_txn'
    WHEN row_number() OVER (PARTITION BY fault, txn_id ORDER BY file_name, line_no) > 1
        THEN 'repeated_txn'
    ELSE 'accepted'
END AS verdict
FROM (${refund_rows_parse})

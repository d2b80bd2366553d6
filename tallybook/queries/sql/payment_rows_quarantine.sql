WITH
checked AS (
    SELECT file_name, line_no, txn_id, order_id, coalesce(fault, CASE
        WHEN txn_id IN (SELECT txn_id FROM payment_register) THEN 'known_txn'
        WHEN order_id IN (SELECT order_id FROM payment_register) THEN 'known_order'
    END) AS verdict
    FROM (${payment_rows_parse})
),
by_txn AS (
    SELECT * REPLACE (
        coalesce(verdict, if(row_number() OVER w > 1, 'repeated_txn', NULL)) AS verdict
    )
    FROM checked
    WINDOW w AS (PARTITION BY verdict, txn_id ORDER BY file_name, line_no)
)
SELECT * REPLACE (
    coalesce(verdict, if(row_number() OVER v > 1, 'repeated_order', 'accepted')) AS verdict
)
FROM by_txn
WINDOW v AS (PARTITION BY verdict, order_id ORDER BY file_name, line_no)

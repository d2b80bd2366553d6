-- Common table expressions: what the inbox adds to each table when its files take their `turns`.
lines AS MATERIALIZED (${inbox_decode}),
found_payments AS MATERIALIZED (${payment_rows}),
found_refunds AS MATERIALIZED (${refund_rows}),
found_notices AS MATERIALIZED (${notice_rows}),
new_payments AS (
    SELECT
        * EXCLUDE (file_name, line_no, registry_date, order_id, fault),
        NULL::VARCHAR AS payment_purpose, registry_date, order_id, file_name AS source_file
    FROM found_payments SEMI JOIN (${loaded_payment_files}) USING (file_name)
),
new_refunds AS (
    WITH
    claims AS (SELECT file_name, fault, txn_id::VARCHAR AS claim FROM found_refunds),
    held AS (SELECT txn_id::VARCHAR AS claim FROM refund_register)
    SELECT * EXCLUDE (file_name, line_no, fault), file_name AS source_file
    FROM found_refunds SEMI JOIN (${loaded_files}) USING (file_name)
),
new_notices AS MATERIALIZED (
    WITH
    claims AS (
        SELECT
            file_name,
            if(order_id IN (SELECT order_id FROM (${order_pointers}) WHERE web_rows > 1),
                'ambiguous', fault) AS fault,
            notice_id::VARCHAR AS claim
        FROM found_notices
    ),
    held AS (SELECT notice_id::VARCHAR AS claim FROM notices)
    SELECT
        * EXCLUDE (file_name, line_no, fault),
        NULL::VARCHAR AS send_result, file_name AS source_file
    FROM found_notices SEMI JOIN (${loaded_files}) USING (file_name)
),
new_items AS (
    SELECT * EXCLUDE (fault)
    FROM (${item_rows})
    WHERE file_name IN (SELECT source_file FROM new_notices)
    QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
)

WITH
found AS MATERIALIZED (${payment_rows_parse}),
outcomes AS MATERIALIZED (${payment_backlog_load}),
taken AS (
    SELECT order_id FROM payment_register WHERE order_id IS NOT NULL
    UNION SELECT order_id FROM found JOIN outcomes USING (file_name) WHERE outcome = 'loaded'
),
faults AS (
    SELECT file_name, arg_min(fault, line_no) AS first_fault
    FROM found
    WHERE fault IS NOT NULL
    GROUP BY file_name
)
SELECT
    txn_id, file_name, line_no, order_id, amount, currency,
    coalesce(first_fault, outcome) AS reason,
    count(*) OVER (PARTITION BY txn_id) AS copies,
    order_id IN (FROM taken) AS order_taken
FROM found
JOIN outcomes USING (file_name)
LEFT JOIN faults USING (file_name)
WHERE fault IS NULL AND txn_id NOT IN (SELECT txn_id FROM payment_register)
QUALIFY bool_and(outcome <> 'loaded') OVER (PARTITION BY txn_id)
    AND row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_no) = 1

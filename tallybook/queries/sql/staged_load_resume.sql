WITH
staged AS MATERIALIZED (
    SELECT
        file_name, line_no, 'payment_register' AS target, txn_id, order_id, fault,
        txn_id IN (SELECT txn_id FROM payment_register) AS known_txn,
        order_id IN (SELECT order_id FROM payment_register) AS known_order
    FROM (${staged_payments_read})
    UNION ALL BY NAME
    SELECT
        file_name, line_no, 'refund_register' AS target, txn_id, fault,
        txn_id IN (SELECT txn_id FROM refund_register) AS known_txn
    FROM (${staged_refunds_read})
),
files AS (
    SELECT file_name, target, count(*) AS rows_found, bool_and(fault IS NULL AND known_txn) AS done
    FROM staged
    GROUP BY ALL
),
failures AS (
    SELECT file_name, target
    FROM staged JOIN files USING (file_name, target)
    WHERE NOT done
    QUALIFY fault IS NOT NULL OR known_txn OR known_order
        OR row_number() OVER (PARTITION BY target, txn_id ORDER BY file_name, line_no) > 1
        OR count(order_id) OVER (PARTITION BY order_id ORDER BY file_name, line_no) > 1
)
SELECT
    file_name,
    target,
    CASE
        WHEN done THEN 'done'
        WHEN file_name = failed THEN 'failed'
        WHEN file_name > failed THEN 'waiting'
        ELSE 'loaded'
    END AS outcome,
    rows_found,
    if(outcome = 'loaded', rows_found, 0) AS rows_loaded
FROM files
LEFT JOIN (SELECT target, min(file_name) AS failed FROM failures GROUP BY target) USING (target)

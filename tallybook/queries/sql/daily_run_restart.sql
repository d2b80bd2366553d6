WITH turns AS (${name_turns}), ${inbox_load},
changed_bills AS (
    SELECT * EXCLUDE (linked, promoted) FROM (${bills_after_load}) EXCEPT SELECT * FROM bills
)
SELECT target, record_id, count(*) AS records
FROM (
    SELECT 'payment_register' AS target, txn_id AS record_id FROM new_payments
    UNION ALL SELECT 'refund_register', txn_id FROM new_refunds
    UNION ALL SELECT 'notice_items', txn_id FROM new_items
    UNION ALL SELECT 'notices', notice_id FROM new_notices
    UNION ALL SELECT 'outbox', notice_id FROM new_notices
    UNION ALL SELECT 'bills', bill_no FROM changed_bills
)
GROUP BY ALL

-- The files of `found_payments` that load when they take their `turns`.
WITH
claims AS (
    SELECT file_name, fault, unnest(['t' || txn_id, 'o' || order_id]) AS claim FROM found_payments
),
held AS (SELECT unnest(['t' || txn_id, 'o' || order_id]) AS claim FROM payment_register)
SELECT * FROM (${loaded_files})

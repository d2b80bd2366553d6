WITH
payments AS (
    SELECT txn_id, order_id, net_amount, payment_ts FROM payment_register
    UNION ALL SELECT txn_id, order_id, net_amount, payment_ts FROM (${stream_payment_load})
),
paid AS (FROM payments QUALIFY txn_id = min(txn_id) OVER (PARTITION BY order_id))
SELECT
    bill_no, order_id, if(txn_id IS NULL, 'waiting', 'credited') AS state, txn_id,
    net_amount AS inet_amount,
    if(txn_id IS NULL, inet_ts, payment_ts) AS inet_ts,
    if(txn_id IS NULL, notified, true) AS notified,
    if(txn_id IS NULL, ps_id, 3) AS ps_id
FROM bills LEFT JOIN paid USING (order_id)
WHERE is_internet AND NOT is_paid AND bills.inet_amount IS NULL

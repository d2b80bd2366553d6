SELECT
    bill_no, order_id, txn_id, net_amount AS new_amount, payment_ts AS new_ts,
    inet_ts AS old_ts, notified AS old_notified, ps_id AS old_ps_id,
    count(*) OVER (PARTITION BY order_id) AS order_bills,
    net_amount IS NULL AS stays_open
FROM bills JOIN (${first_payments}) USING (order_id)
WHERE is_internet AND NOT is_paid AND inet_amount IS NULL

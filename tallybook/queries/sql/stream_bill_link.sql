SELECT
    bill_no, order_id, txn_id, new_amount AS inet_amount, new_ts AS inet_ts,
    true AS notified, 3 AS ps_id
FROM (${bill_link_changes})

-- Columns: the six fields of a notice from the typed list `f`, and whether one is malformed.
f[1].whole AS notice_id, f[2].ts AS payment_ts, f[3].money AS amount, f[4].whole AS txn_id,
f[5].txt AS client_id, f[6].whole AS order_id,
list_count([
    notice_id::VARCHAR, payment_ts::VARCHAR, amount::VARCHAR, txn_id::VARCHAR, client_id,
    order_id::VARCHAR
]) < len(list_filter(f, lambda v: v.given)) AS malformed

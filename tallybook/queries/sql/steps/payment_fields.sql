-- Columns: the nine fields of a payment from the typed list `f`, and whether one is malformed.
f[1].whole AS txn_id, f[2].txt AS client_id, f[3].money AS amount, f[4].txt AS currency,
f[5].money AS net_amount, f[6].ts AS payment_ts, f[7].txt AS wallet, f[8].txt AS description,
f[9].txt AS payment_type,
list_count([
    txn_id::VARCHAR, client_id, amount::VARCHAR, currency, net_amount::VARCHAR,
    payment_ts::VARCHAR, wallet, description, payment_type
]) < len(list_filter(f[1:9], lambda v: v.given)) AS malformed

-- Columns: the eleven fields of a refund from the typed list `f`, and whether one is malformed.
f[1].whole AS txn_id, f[2].money AS amount, f[3].txt AS currency, f[4].ts AS refund_ts,
f[5].txt AS wallet, f[6].money AS goods_amount, f[7].txt AS goods_currency, f[8].txt AS order_ref,
f[9].txt AS phone, f[10].txt AS payment_type, f[11].txt AS refund_id,
list_count([
    txn_id::VARCHAR, amount::VARCHAR, currency, refund_ts::VARCHAR, wallet, goods_amount::VARCHAR,
    goods_currency, order_ref, phone, payment_type, refund_id
]) < len(list_filter(f[1:11], lambda v: v.given)) AS malformed

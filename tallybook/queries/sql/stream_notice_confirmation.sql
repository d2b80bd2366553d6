SELECT
    notice_id, txn_id, registry_date, net_amount,
    n.amount = p.amount AS amounts_agree,
    (registry_date - n.payment_ts::DATE)::INTEGER AS delay_days
FROM notices n JOIN payment_register p USING (txn_id)

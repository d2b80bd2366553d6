SELECT
    txn_id,
    order_id,
    r.amount AS refund_amount,
    p.amount AS paid_amount,
    (refund_ts::DATE - payment_ts::DATE)::INTEGER AS days_to_refund,
    CASE
        WHEN p.txn_id IS NULL THEN 'no_payment'
        WHEN r.currency <> p.currency THEN 'currency_differs'
        WHEN r.amount > p.amount THEN 'above_payment'
        WHEN refund_ts < payment_ts THEN 'before_payment'
        WHEN regexp_full_match(trim(order_ref, ' '), '[0-9]{1,18}')
            AND try_cast(order_ref AS BIGINT) <> order_id THEN 'other_order'
        ELSE 'ok'
    END AS verdict
FROM refund_register r LEFT JOIN payment_register p USING (txn_id)

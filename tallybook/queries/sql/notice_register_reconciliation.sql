SELECT
    txn_id,
    coalesce(copies, 0) AS notice_count,
    notice_id,
    n.amount AS notice_amount,
    p.amount AS register_amount,
    CASE
        WHEN p.txn_id IS NULL THEN 'notice_only'
        WHEN n.txn_id IS NULL THEN 'register_only'
        WHEN n.amount IS DISTINCT FROM p.amount THEN 'amount_differs'
        WHEN n.order_id IS DISTINCT FROM p.order_id THEN 'order_differs'
        WHEN n.payment_ts IS DISTINCT FROM p.payment_ts THEN 'time_differs'
        ELSE 'match'
    END AS verdict
FROM (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS copies
    FROM notices
    WHERE txn_id IS NOT NULL
    QUALIFY notice_id = min(notice_id) OVER (PARTITION BY txn_id)
) n
FULL JOIN payment_register p USING (txn_id)

SELECT
    order_id,
    count(*) AS credited_bills,
    sum(inet_amount)::DECIMAL(28, 2) AS credited,
    txn_id,
    net_amount,
    CASE
        WHEN txn_id IS NULL THEN 'no_payment'
        WHEN net_amount IS NULL THEN 'no_net_amount'
        WHEN count(*) > 1 AND bool_and(inet_amount = net_amount) THEN 'credited_repeatedly'
        ELSE 'amount_differs'
    END AS finding
FROM bills LEFT JOIN (${first_payments}) USING (order_id)
WHERE ps_id = 3 AND inet_amount IS NOT NULL AND order_id IS NOT NULL
GROUP BY order_id, txn_id, net_amount
HAVING credited IS DISTINCT FROM net_amount

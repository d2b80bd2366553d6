SELECT *, CASE WHEN registry_date IS NOT NULL
    THEN sum(payout) OVER (PARTITION BY currency ORDER BY registry_date NULLS LAST)
END::DECIMAL(28, 2) AS running_payout
FROM (
    SELECT
        registry_date,
        currency,
        count(txn_id) AS payments,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gross,
        coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net,
        coalesce(sum(amount::DECIMAL(28, 2) - net_amount), 0)::DECIMAL(28, 2) AS fees,
        count(refund_txn) AS refunds,
        coalesce(sum(refund_amount), 0)::DECIMAL(28, 2) AS refunded,
        (net - refunded)::DECIMAL(28, 2) AS payout
    FROM (
        SELECT * FROM payment_register
        UNION ALL BY NAME
        SELECT registry_date, currency, txn_id AS refund_txn, amount AS refund_amount
        FROM refund_register
    )
    GROUP BY registry_date, currency
)

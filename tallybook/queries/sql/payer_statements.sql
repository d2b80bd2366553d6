WITH paid AS (SELECT * FROM (${payer_payments}) WHERE currency = 'RUB')
SELECT
    *,
    row_number() OVER so_far AS entry_no,
    (sum(coalesce(amount, 0)) OVER so_far)::DECIMAL(28, 2) AS running_total
FROM (
    SELECT txn_id, 'payment' AS kind, payer, payment_ts AS event_ts, amount FROM paid
    UNION ALL
    SELECT txn_id, 'refund', payer, refund_ts, -r.amount
    FROM refund_register r JOIN paid USING (txn_id, currency)
)
WINDOW so_far AS (PARTITION BY payer ORDER BY event_ts NULLS LAST, txn_id, kind)

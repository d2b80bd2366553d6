SELECT *, (billed - paid + refunded)::DECIMAL(28, 2) AS balance
FROM (
    SELECT
        order_id,
        coalesce((
            SELECT round(sum(qty::DECIMAL(38, 3) * price), 2)
            FROM bill_items JOIN bills USING (bill_no)
            WHERE bills.order_id = o.order_id
        ), 0)::DECIMAL(28, 2) AS billed,
        coalesce((
            SELECT sum(amount)
            FROM payment_register p
            WHERE p.order_id = o.order_id AND currency = 'RUB'
        ), 0)::DECIMAL(28, 2) AS paid,
        coalesce((
            SELECT sum(r.amount)
            FROM refund_register r JOIN payment_register p USING (txn_id, currency)
            WHERE p.order_id = o.order_id AND currency = 'RUB'
        ), 0)::DECIMAL(28, 2) AS refunded
    FROM (SELECT order_id FROM bills UNION SELECT order_id FROM payment_register) o
    WHERE order_id <> 0
)

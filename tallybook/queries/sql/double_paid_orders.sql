SELECT
    order_id,
    count(*) AS payments,
    min(txn_id) FILTER (nth = 1) AS first_txn_id,
    coalesce(sum(amount) FILTER (nth > 1), 0)::DECIMAL(28, 2) AS extra_amount,
    date_sub('second', min(payment_ts) FILTER (nth = 1), min(payment_ts) FILTER (nth = 2))
        AS seconds_to_second
FROM (
    SELECT
        *, row_number() OVER (PARTITION BY order_id ORDER BY payment_ts NULLS LAST, txn_id) AS nth
    FROM (SELECT DISTINCT ON (order_id, txn_id) * FROM notices ORDER BY order_id, txn_id, notice_id)
    WHERE order_id IS NOT NULL AND txn_id IS NOT NULL
)
GROUP BY order_id
HAVING count(*) > 1

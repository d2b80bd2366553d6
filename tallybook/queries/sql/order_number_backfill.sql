SELECT *, CASE
    WHEN derived_order IS NULL THEN 'bad_order'
    WHEN derived_order IN (SELECT order_id FROM payment_register) THEN 'taken'
    WHEN row_number() OVER (PARTITION BY derived_order ORDER BY txn_id) > 1 THEN 'repeated'
    ELSE 'filled'
END AS outcome
FROM (
    SELECT txn_id, client_id, ${order_number} AS derived_order
    FROM payment_register
    WHERE order_id IS NULL
)

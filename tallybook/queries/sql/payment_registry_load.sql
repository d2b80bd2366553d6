WITH turns AS (${name_turns}), ${inbox_load}
SELECT * FROM payment_register UNION ALL BY NAME SELECT * FROM new_payments

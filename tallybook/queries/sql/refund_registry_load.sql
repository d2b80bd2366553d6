WITH turns AS (${name_turns}), ${inbox_load}
SELECT * FROM refund_register UNION ALL BY NAME SELECT * FROM new_refunds

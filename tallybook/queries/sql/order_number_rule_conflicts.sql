SELECT txn_id, client_id, ${order_number} AS load_order, CASE
    WHEN regexp_matches(client_id, ' #[0-9]') AND regexp_full_match(entry, ' *[+-]?[0-9]+ *')
        THEN try_cast(entry AS INTEGER)::BIGINT
END AS check_order
FROM (SELECT *, replace(string_split(client_id, '#')[2], '"', '') AS entry FROM payment_register)
WHERE load_order IS DISTINCT FROM check_order

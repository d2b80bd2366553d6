SELECT txn_id, order_id, net_amount, registry_date, CASE
    WHEN order_id IS NULL THEN 'no_order'
    WHEN count(bill_no) = 0 THEN 'no_bill'
    WHEN count(*) FILTER (is_internet) = 0 THEN 'not_internet'
    WHEN count(*) FILTER (is_internet AND is_paid) > 0 THEN 'already_paid'
    ELSE 'unknown_state'
END AS reason
FROM payment_register LEFT JOIN bills USING (order_id)
GROUP BY txn_id, order_id, net_amount, registry_date
HAVING count(*) FILTER (inet_amount IS NOT NULL OR is_internet AND NOT is_paid) = 0

SELECT
    file_name, bill_no, txn_id, order_id, is_internet, is_paid, inet_amount,
    (is_internet AND NOT is_paid AND inet_amount IS NULL) IS TRUE AS would_link
FROM (${load_check_bills}) JOIN payment_register USING (order_id)

-- All bills after linking `paid` and promoting by the orders in `announced`.
SELECT
    bill_no, order_id, is_internet, is_paid,
    if(linked, net_amount, inet_amount) AS inet_amount,
    if(linked, payment_ts, inet_ts) AS inet_ts,
    if(linked, true, notified) AS notified,
    if(linked, 3, ps_id) AS ps_id,
    if(promoted, 2, status) AS status,
    linked,
    promoted
FROM (
    SELECT
        *,
        (is_internet AND NOT is_paid AND inet_amount IS NULL AND txn_id IS NOT NULL) IS TRUE
            AS linked,
        (coalesce(status, 0) < 2 AND bill_no IN (
            SELECT bill_no FROM (${order_pointers}) SEMI JOIN announced USING (order_id)
        )) IS TRUE AS promoted
    FROM bills
    LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM paid ORDER BY order_id, txn_id) USING (order_id)
)

SELECT
    notice_id,
    n.order_id,
    coalesce(web_rows, 0) AS web_rows,
    CASE
        WHEN n.order_id IS NULL THEN 'no_order'
        WHEN w.web_rows IS NULL THEN 'unknown_order'
        WHEN w.web_rows > 1 THEN 'ambiguous'
        WHEN w.bill_no IS NULL THEN 'no_bill'
        WHEN b.bill_no IS NULL THEN 'unknown_bill'
        ELSE 'found'
    END AS result,
    w.bill_no,
    status
FROM notices n
LEFT JOIN (${order_pointers}) w ON w.order_id = n.order_id
LEFT JOIN bills b ON b.bill_no = w.bill_no

SELECT order_id, bill_no, status, count(*) OVER (PARTITION BY order_id) AS bill_count, (
    SELECT bool_and(w.bill_no IS NOT DISTINCT FROM b.bill_no)
    FROM web_orders w
    WHERE w.order_id = b.order_id
) AS web_agrees
FROM bills b
WHERE order_id IS NOT NULL
QUALIFY bill_no = min(bill_no) OVER (PARTITION BY order_id)

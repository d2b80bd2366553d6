SELECT *
FROM (
    SELECT
        bill_no, order_id, status, by_all_bills,
        by_all_bills AND bill_no = min(bill_no) OVER (PARTITION BY order_id) AS by_first_bill,
        (bill_no IN (SELECT bill_no FROM (${order_bill_lookup}))) IS TRUE AS by_web_order
    FROM (SELECT *, (order_id IN (SELECT order_id FROM notices)) IS TRUE AS by_all_bills FROM bills)
)
WHERE coalesce(status, 0) < 2
    AND NOT (by_all_bills = by_first_bill AND by_first_bill = by_web_order)

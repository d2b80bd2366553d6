-- Per order, its number of web rows and the bill of a single one.
SELECT order_id, count(*) AS web_rows, if(count(*) = 1, min(bill_no), NULL) AS bill_no
FROM web_orders
GROUP BY order_id

WITH ${order_lines},
b AS (
    SELECT *, trim(item_name, ' ') AS plain, row_number() OVER (
        PARTITION BY order_id, code, qty, plain ORDER BY bill_no, item_no NULLS LAST, item_name
    ) AS nth
    FROM billed
),
r AS (
    SELECT *, trim(item_name, ' ') AS plain, row_number() OVER (
        PARTITION BY order_id, code, qty, plain ORDER BY item_id
    ) AS nth
    FROM receipted
),
b_left AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, code, qty ORDER BY bill_no, item_no NULLS LAST, item_name
    ) AS place
    FROM b ANTI JOIN r USING (order_id, code, qty, plain, nth)
),
r_left AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, code, qty ORDER BY item_id) AS place
    FROM r ANTI JOIN b USING (order_id, code, qty, plain, nth)
)
SELECT order_id, item_id, bill_no, item_no,
    b_left.item_name AS bill_name, r_left.item_name AS fiscal_name
FROM b_left JOIN r_left USING (order_id, code, qty, place)
WHERE order_id >= 70520

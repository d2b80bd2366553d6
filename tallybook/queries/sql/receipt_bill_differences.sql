WITH ${order_lines}
SELECT order_id, code, billed_qty, receipt_qty, CASE
    WHEN billed_qty IS NULL THEN 'not_billed'
    WHEN receipt_qty IS NULL THEN 'not_receipted'
    ELSE 'quantity'
END AS difference
FROM (
    SELECT order_id, code, sum(coalesce(qty, 0))::DECIMAL(28, 3) AS billed_qty
    FROM billed GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, code, sum(coalesce(qty, 0))::DECIMAL(28, 3) AS receipt_qty
    FROM receipted GROUP BY ALL
) USING (order_id, code)
WHERE code IS NOT NULL
    AND order_id IN (SELECT order_id FROM notices)
    AND billed_qty IS DISTINCT FROM receipt_qty

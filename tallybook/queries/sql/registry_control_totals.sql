WITH
found AS (
    SELECT file_name, doc_class, count(*) AS rows_found,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_found
    FROM (
        SELECT file_name, 'payments' AS doc_class, amount FROM (${payment_rows_parse})
        UNION ALL
        SELECT file_name, 'refunds', amount FROM (${refund_rows_parse})
    )
    GROUP BY ALL
),
feet AS (
    SELECT file_name, [
        arg_max(line[14:], line_no) FILTER (line LIKE 'Всего строк: %'),
        arg_max(line[17:], line_no) FILTER (line LIKE 'Всего на сумму: %')
    ] AS cut
    FROM document_lines
    GROUP BY file_name
)
SELECT found.*, f[1].whole AS stated_rows, f[2].money AS stated_amount, CASE
    WHEN stated_rows IS NULL OR stated_amount IS NULL THEN 'no_totals'
    WHEN stated_rows <> rows_found THEN 'count_differs'
    WHEN stated_amount <> amount_found THEN 'amount_differs'
    ELSE 'ok'
END AS verdict
FROM found JOIN (SELECT file_name, ${typed_fields} AS f FROM feet) USING (file_name)

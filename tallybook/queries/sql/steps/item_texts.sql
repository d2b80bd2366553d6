-- Each receipt line in `lines` as written: transaction, name, quantity and price.
SELECT file_name, line_no, list_prepend(last_txn, list_transform(
    [m.item_name, m.qty, m.price],
    lambda part: regexp_replace(part, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
)) AS cut
FROM (
    SELECT *, regexp_extract(line, '(?s)^(.*) (.*)\*(.*) руб\.', ['item_name', 'qty', 'price']) AS m
    FROM (${letter_lines})
    WHERE label IS NULL AND line LIKE '% %*% руб.%'
)

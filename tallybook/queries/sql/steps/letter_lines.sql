-- The lines of the letters in `lines`: `label` numbers a label line, `stated` is its value.
SELECT
    *,
    max(if(label = 1, line_no, NULL)) OVER so_far AS opened_at,
    last_value(if(label = 4, stated, NULL) IGNORE NULLS) OVER so_far AS last_txn
FROM (
    SELECT
        file_name,
        line_no,
        line,
        CASE
            WHEN line LIKE 'Извещение № %' THEN 1
            WHEN line LIKE 'Время платежа: %' THEN 2
            WHEN line LIKE 'Сумма: % RUB' THEN 3
            WHEN line LIKE 'Номер транзакции: %' THEN 4
            WHEN line LIKE 'Идентификатор клиента: %' THEN 5
            WHEN line LIKE 'Номер в магазине: %' THEN 6
        END AS label,
        regexp_replace(if(label = 3, line[:-5], line), '^[^:№]*. ', '') AS stated
    FROM lines
    WHERE file_name IN (SELECT file_name FROM (${file_classes}) WHERE doc_class = 'notice')
)
WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)

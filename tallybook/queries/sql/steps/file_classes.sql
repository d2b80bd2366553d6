-- The marker counts and class of each file in `lines`.
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (contains(line, ' shop.example;')) AS payment_lines,
    count(*) FILTER (contains(line, 'REF')) AS refund_lines,
    bool_or(contains(line, 'Извещение №')) AS has_notice,
    CASE
        WHEN payment_lines > 0 THEN 'payments'
        WHEN refund_lines > 0 THEN 'refunds'
        WHEN has_notice THEN 'notice'
        ELSE 'empty'
    END AS doc_class
FROM lines
GROUP BY file_name

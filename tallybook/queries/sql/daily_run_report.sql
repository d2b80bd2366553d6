WITH turns AS (${name_turns}), ${inbox_load},
found AS (
    SELECT file_name FROM found_payments
    UNION ALL SELECT file_name FROM found_refunds
    UNION ALL SELECT file_name FROM found_notices
),
loaded AS (
    SELECT source_file FROM new_payments
    UNION SELECT source_file FROM new_refunds
    UNION SELECT source_file FROM new_notices
)
SELECT
    file_name,
    doc_class,
    CASE
        WHEN doc_class IS NULL THEN 'ignored'
        WHEN doc_class = 'empty' THEN 'empty'
        WHEN source_file IS NULL THEN 'refused'
        ELSE 'loaded'
    END AS outcome,
    coalesce(row_count, 0) AS rows_found,
    if(outcome = 'loaded', rows_found, 0) AS rows_loaded,
    coalesce(item_count, 0) AS items_loaded
FROM inbox_files
LEFT JOIN (${file_classes}) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS row_count FROM found GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS item_count FROM new_items GROUP BY ALL) USING (file_name)
LEFT JOIN loaded ON source_file = file_name

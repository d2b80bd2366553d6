WITH lines AS (SELECT * FROM document_lines)
SELECT
    file_name,
    line_no,
    coalesce(registry_date::VARCHAR, 'undated') || '-' || file_name || '-payments.csv'
        AS staged_name,
    array_to_string(list_resize(cut, 9, ''), ';')
        || concat(';;', strftime(registry_date, '%d.%m.%Y'), ';') AS staged_line
FROM (${routed_lines})
WHERE doc_class = 'payments' AND contains(line, 'shop.example') AND coalesce(result, 'ok') = 'ok'

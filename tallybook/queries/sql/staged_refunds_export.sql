WITH lines AS (SELECT * FROM document_lines)
SELECT
    file_name,
    line_no,
    coalesce(registry_date::VARCHAR, 'undated') || '-' || file_name || '-returns.csv'
        AS staged_name,
    concat(array_to_string(list_resize(cut, 11, ''), ';'), ';', strftime(registry_date, '%d.%m.%Y'))
        AS staged_line
FROM (${routed_lines})
WHERE doc_class = 'refunds' AND contains(line, 'REF') AND coalesce(result, 'ok') = 'ok'

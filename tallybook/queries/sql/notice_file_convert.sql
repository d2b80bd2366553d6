WITH lines AS (SELECT * FROM document_lines)
SELECT file_name, line_no, 'notices' AS kind, array_to_string(cut, '^') AS staged_line
FROM (${header_texts})
WHERE NOT bad_labels
UNION ALL
SELECT file_name, line_no, 'items',
    concat_ws('^', cut[1], replace(cut[2], '\"', '""""'), cut[3], cut[4])
FROM (${item_texts})
WHERE cut[1] IS NOT NULL

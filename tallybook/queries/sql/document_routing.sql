WITH lines AS (SELECT * FROM document_lines)
${file_classes}

WITH lines AS MATERIALIZED (${inbox_decode})
SELECT file_name, charset, line_count, doc_class
FROM (${file_classes}) JOIN (SELECT DISTINCT file_name, charset FROM lines) USING (file_name)

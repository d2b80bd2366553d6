SELECT file_name, line_no, line, doc_class, CASE
    WHEN line LIKE 'Извещение № %' AND doc_class IN ('payments', 'refunds') THEN 'notice'
    WHEN line LIKE '%REF%' AND line NOT LIKE '%shop.example%' AND doc_class = 'payments'
        THEN 'refund'
    WHEN line LIKE '%shop.example%' AND line LIKE '%;%' AND doc_class <> 'payments' THEN 'payment'
END AS looks_like
FROM document_lines JOIN (${document_routing}) USING (file_name)
WHERE looks_like IS NOT NULL

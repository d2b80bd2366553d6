SELECT * REPLACE (
    coalesce(verdict, if(row_number() OVER w > 1, 'repeated_id', 'accepted')) AS verdict
)
FROM (
    SELECT file_name, line_no, notice_id, order_id, coalesce(fault, CASE
        WHEN notice_id IN (SELECT notice_id FROM notices) THEN 'known_id'
        WHEN web_rows > 1 THEN 'ambiguous_order'
    END) AS verdict
    FROM (${notice_headers_parse}) LEFT JOIN (${order_pointers}) USING (order_id)
)
WINDOW w AS (PARTITION BY verdict, notice_id ORDER BY file_name, line_no)

WITH
lines AS MATERIALIZED (${inbox_decode}),
bodies AS (
    SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS body
    FROM lines
    GROUP BY file_name
)
SELECT
    file_name,
    doc_class,
    CASE
        WHEN doc_class IN ('payments', 'refunds') AND result = 'ok' THEN registry_date::VARCHAR
        ELSE strftime(received_at, '%Y-%m-%d_%H_%M_%S')
    END || '-' || safe_name || if(doc_class = 'refunds', '-returns', '') AS archive_name,
    strlen(body) AS text_bytes,
    md5(body) AS text_md5
FROM bodies
JOIN (${inbox_pickup}) USING (file_name)
JOIN (${file_classes}) USING (file_name)
LEFT JOIN (${file_dates}) USING (file_name)

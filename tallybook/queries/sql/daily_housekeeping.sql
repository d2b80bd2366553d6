SELECT file_name, received_at, outcome, rows_loaded, archive_name, text_md5
FROM inbox_files
JOIN (${daily_run_report}) USING (file_name)
LEFT JOIN (${document_archive}) USING (file_name)
WHERE received_at > (SELECT max(received_at) FROM inbox_files) - INTERVAL 61 DAY

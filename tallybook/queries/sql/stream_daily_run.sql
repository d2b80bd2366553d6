WITH turns AS (SELECT file_name, received_at AS turn FROM inbox_files), ${inbox_load}
SELECT * FROM (${bills_after_load})

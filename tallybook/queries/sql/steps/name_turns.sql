-- Files take their turn by name alone.
SELECT file_name, 0 AS turn FROM inbox_files

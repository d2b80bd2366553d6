SELECT
    file_name,
    '_' || ltrim(file_name, '-') AS safe_name,
    octet_length(content) AS size_bytes,
    received_at
FROM inbox_files
WHERE contains(file_name, 'payreg') AND file_name NOT LIKE 'smime%.p7s' AND size_bytes > 0

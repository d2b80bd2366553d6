-- The lines of the old-layout registries.
WITH texts AS (
    SELECT file_name, 'windows-1251' AS charset, ${windows_1251} AS body
    FROM legacy_files
    WHERE contains(file_name, 'payreg')
)
${text_lines}

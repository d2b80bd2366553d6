WITH texts AS (
    SELECT
        file_name,
        if(try(decode(content)) IS NULL, 'windows-1251', 'utf-8') AS charset,
        coalesce(try(decode(content)), ${windows_1251}) AS body
    FROM inbox_files SEMI JOIN (${inbox_pickup}) USING (file_name)
)
${text_lines}

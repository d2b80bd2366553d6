-- The registry date of each file in `lines` that has a date line.
SELECT
    file_name,
    count(*) AS date_lines,
    count(DISTINCT stated) AS date_values,
    CASE WHEN date_values > 1 THEN 'conflict' WHEN min(dt) IS NULL THEN 'malformed' ELSE 'ok' END
        AS result,
    if(result = 'ok', min(dt), NULL) AS registry_date
FROM (
    SELECT
        file_name,
        trim(string_split(line, ': ')[2], ' ') AS stated,
        CASE WHEN regexp_full_match(stated, '\d\d\.\d\d\.\d{4}')
            THEN try_strptime(stated, '%d.%m.%Y')::DATE END AS dt
    FROM lines
    WHERE regexp_matches(line, 'Дата (платежей|возвратов): ')
)
GROUP BY file_name

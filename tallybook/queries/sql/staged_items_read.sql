WITH layout(suffix, separator, width) AS (VALUES ('-items.csv', '^', 4))
SELECT
    file_name, line_no,
    f[1].whole AS txn_id, f[2].txt AS item_name, f[3].qty AS qty, f[4].money AS price,
    CASE
        WHEN f IS NULL THEN 'bad_layout'
        WHEN f[1].given AND txn_id IS NULL
            OR f[3].given AND qty IS NULL
            OR f[4].given AND price IS NULL THEN 'bad_value'
        WHEN txn_id IS NULL OR item_name IS NULL THEN 'missing_value'
    END AS fault
FROM (${staged_fields})

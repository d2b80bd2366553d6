-- The typed receipt lines in `lines`.
SELECT
    file_name,
    line_no,
    f[1].whole AS txn_id,
    nullif(array_to_string(
        list_transform(string_split(cut[2], '\"'), lambda part: replace(part, '"', '')), '"'
    ), '') AS item_name,
    f[3].qty AS qty,
    f[4].money AS price,
    CASE
        WHEN cut[1] IS NULL THEN 'no_txn'
        WHEN f[1].given AND txn_id IS NULL
            OR f[3].given AND qty IS NULL
            OR f[4].given AND price IS NULL THEN 'bad_value'
        WHEN txn_id IS NULL OR item_name IS NULL THEN 'missing_value'
    END AS fault
FROM (SELECT *, ${typed_fields} AS f FROM (${item_texts}))

-- DuckDB measures edit distance in bytes, so each pair is first rewritten in one-byte letters.
WITH ${order_lines},
pairs AS (
    SELECT DISTINCT bill_no, b.item_name, qty, item_id, r.item_name AS fiscal_name
    FROM billed b JOIN receipted r USING (order_id, qty)
    WHERE b.code IS NULL AND b.item_name IS NOT NULL
),
lettered AS (
    SELECT
        *,
        array_to_string(list_distinct(regexp_extract_all(item_name || fiscal_name, '(?s).')), '')
            AS letters,
        array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS bytes
    FROM pairs
)
SELECT * EXCLUDE (letters, bytes), levenshtein(
    translate(trim(item_name, ' '), letters, bytes),
    translate(trim(fiscal_name, ' '), letters, bytes)
)::INTEGER AS distance
FROM lettered
QUALIFY row_number() OVER (PARTITION BY bill_no, item_name, qty ORDER BY distance, item_id) = 1

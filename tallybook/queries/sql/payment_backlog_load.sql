WITH
turns AS (SELECT DISTINCT file_name, 0 AS turn FROM document_lines),
found_payments AS MATERIALIZED (${payment_rows_parse}),
vetted AS (
    SELECT
        file_name,
        CASE
            WHEN count(fault) > 0 THEN 'faulty'
            WHEN least(count(DISTINCT txn_id), count(DISTINCT order_id)) < count(*)
                THEN 'repeated_key'
            WHEN bool_or(txn_id IN (SELECT txn_id FROM payment_register)
                OR order_id IN (SELECT order_id FROM payment_register)) THEN 'known_key'
            WHEN file_name NOT IN (${loaded_payment_files}) THEN 'taken_key'
            ELSE 'loaded'
        END AS outcome,
        count(*) AS rows_found,
        count(fault) AS faulty_rows
    FROM found_payments
    GROUP BY file_name
)
SELECT *, if(outcome = 'loaded', rows_found, 0) AS rows_loaded FROM vetted

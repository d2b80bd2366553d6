WITH
turns AS (SELECT DISTINCT file_name, 0 AS turn FROM staged_lines),
staged AS MATERIALIZED (
    SELECT
        file_name, 'notices' AS target, 'n' || notice_id AS claim,
        coalesce(fault, if(web_rows > 1, 'ambiguous_order', NULL)) AS fault
    FROM (${staged_notices_read}) LEFT JOIN (${order_pointers}) USING (order_id)
    UNION ALL
    SELECT file_name, 'notice_items', 't' || txn_id, fault FROM (${staged_items_read})
),
claims AS (
    SELECT * FROM staged WHERE target = 'notices'
    UNION ALL SELECT DISTINCT * FROM staged WHERE target = 'notice_items'
),
held AS (
    SELECT 'n' || notice_id AS claim FROM notices UNION SELECT 't' || txn_id FROM notice_items
),
vetted AS (
    SELECT
        file_name,
        target,
        CASE
            WHEN count(fault) > 0 THEN 'faulty'
            WHEN target = 'notices' AND count(DISTINCT claim) < count(*) THEN 'repeated_key'
            WHEN bool_or(claim IN (SELECT claim FROM held)) THEN 'known_key'
            WHEN file_name NOT IN (${loaded_files}) THEN 'taken_key'
            ELSE 'loaded'
        END AS outcome,
        count(*) AS rows_found,
        count(fault) AS faulty_rows
    FROM staged
    GROUP BY file_name, target
)
SELECT *, if(outcome = 'loaded', rows_found, 0) AS rows_loaded FROM vetted

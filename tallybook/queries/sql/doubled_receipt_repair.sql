WITH
receipts AS (
    SELECT
        txn_id,
        count(*) AS line_count,
        list((trim(item_name, ' '), qty, price) ORDER BY item_id) AS lines,
        list(qty::DECIMAL(28, 3) * price ORDER BY item_id) AS sums
    FROM notice_items
    GROUP BY txn_id
),
first_notices AS (FROM notices QUALIFY notice_id = min(notice_id) OVER (PARTITION BY txn_id)),
counted AS (
    SELECT *, list_max(list_filter(range(1, line_count + 1), lambda n: line_count % n = 0
        AND lines[line_count // n + 1:] IS NOT DISTINCT FROM lines[:line_count - line_count // n]
    )) AS copies
    FROM receipts LEFT JOIN first_notices USING (txn_id)
),
judged AS (
    SELECT txn_id, line_count, copies, list_max(list_filter(range(1, copies + 1), lambda n:
        list_count(sums) = line_count AND round(list_sum(sums[:n * line_count // copies]), 2) = amount
    )) AS paid_copies
    FROM counted
)
SELECT
    *,
    CASE
        WHEN copies = 1 THEN 'single'
        WHEN paid_copies IS NULL THEN 'unconfirmed'
        WHEN paid_copies = copies THEN 'genuine'
        ELSE 'repaired'
    END AS verdict,
    coalesce(line_count - paid_copies * line_count // copies, 0) AS lines_removed
FROM judged

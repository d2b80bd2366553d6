-- The last mismatch of each bill position, and how many names it had to choose from.
SELECT
    bill_no, item_no, order_id, txn_id, fiscal_name,
    count(DISTINCT fiscal_name) OVER (PARTITION BY bill_no, item_no) AS candidates
FROM (${name_mismatches})
QUALIFY row_number() OVER (
    PARTITION BY bill_no, item_no ORDER BY pos_code DESC NULLS FIRST, txn_id DESC, fiscal_name DESC
) = 1

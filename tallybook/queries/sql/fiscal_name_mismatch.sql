SELECT bill_name, fiscal_name, order_id, bill_no, txn_id, item_no, pos_code
FROM (${name_mismatches})
ORDER BY order_id, pos_code NULLS LAST

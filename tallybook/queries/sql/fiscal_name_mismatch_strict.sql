SELECT bill_name, fiscal_name, order_id, bill_no, txn_id, item_no, price
FROM (${name_mismatches})
WHERE same_price AND ps_id = 3

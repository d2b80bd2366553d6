SELECT bill_no, item_no, order_id, txn_id, item_name AS old_name, fiscal_name AS new_name, sku,
    candidates
FROM bill_items JOIN (${winning_names}) USING (bill_no, item_no)
WHERE fiscal_name IS DISTINCT FROM item_name

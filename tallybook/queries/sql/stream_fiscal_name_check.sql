SELECT DISTINCT item_id, bill_no, bill_name, fiscal_name, order_id FROM (${name_mismatches})

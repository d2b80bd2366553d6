-- Every combination of bill line, bill, notice and receipt line that differs in name only.
SELECT
    trim(l.item_name, ' ') AS bill_name, i.item_name AS fiscal_name, order_id, bill_no, txn_id,
    item_no, pos_code, l.price, l.price = i.price AS same_price, ps_id, item_id
FROM bill_items l
JOIN bills USING (bill_no)
JOIN notices USING (order_id)
JOIN notice_items i USING (txn_id)
WHERE order_id >= 70520
    AND l.qty = i.qty
    AND nullif(regexp_extract(l.item_name, '^\d+'), '') = regexp_extract(i.item_name, '^\d+')
    AND trim(l.item_name, ' ') <> trim(i.item_name, ' ')

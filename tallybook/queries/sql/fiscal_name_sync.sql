SELECT
    l.* REPLACE (coalesce(fiscal_name, item_name) AS item_name),
    coalesce(fiscal_name, l.item_name) IS DISTINCT FROM l.item_name AS renamed
FROM bill_items l LEFT JOIN (${winning_names}) USING (bill_no, item_no)

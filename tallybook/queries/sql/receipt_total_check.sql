SELECT notice_id, amount, coalesce(items, 0) AS item_count, items_total, CASE
    WHEN items IS NULL THEN 'no_items'
    WHEN items_total = amount THEN 'equal'
    WHEN items_total > amount THEN 'items_higher'
    WHEN items_total < amount THEN 'items_lower'
    ELSE 'unknown'
END AS verdict
FROM notices
LEFT JOIN (
    SELECT txn_id, count(*) AS items, CASE WHEN bool_and(qty IS NOT NULL AND price IS NOT NULL)
        THEN round(sum(qty::DECIMAL(38, 3) * price), 2)::DECIMAL(28, 2) END AS items_total
    FROM notice_items
    GROUP BY txn_id
) USING (txn_id)

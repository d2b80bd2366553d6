WITH
ties AS MATERIALIZED (
    SELECT bill_no AS member, nullif(order_id, 0) AS link FROM bills
    UNION
    SELECT bill_no, nullif(order_id, 0) FROM web_orders SEMI JOIN bills USING (bill_no)
),
members AS MATERIALIZED (${lowest_connected})
SELECT member AS bill_no, lowest AS group_id, group_bills, group_orders
FROM members
JOIN (
    SELECT lowest, count(DISTINCT member) AS group_bills, count(DISTINCT link) AS group_orders
    FROM members JOIN ties USING (member)
    GROUP BY lowest
) USING (lowest)

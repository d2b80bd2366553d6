WITH
ties AS MATERIALIZED (SELECT payer AS member, nullif(wallet, '') AS link FROM (${payer_payments})),
members AS MATERIALIZED (${lowest_connected})
SELECT member AS payer, lowest AS group_payer, group_size, group_payments
FROM members
JOIN (
    SELECT lowest, count(DISTINCT member) AS group_size, count(*) AS group_payments
    FROM members JOIN ties USING (member)
    GROUP BY lowest
) USING (lowest)

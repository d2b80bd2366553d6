-- All bills after the link and the promotion that follow an inbox load.
WITH
paid AS (SELECT * FROM payment_register UNION ALL BY NAME SELECT * FROM new_payments),
announced AS (SELECT order_id FROM new_notices)
${updated_bills}

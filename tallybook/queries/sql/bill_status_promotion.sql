WITH paid AS (SELECT * FROM payment_register WHERE false), announced AS (SELECT * FROM notices)
SELECT * EXCLUDE (linked) FROM (${updated_bills})

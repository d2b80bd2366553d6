WITH paid AS (SELECT * FROM payment_register), announced AS (SELECT * FROM notices WHERE false)
SELECT * EXCLUDE (promoted) FROM (${updated_bills})

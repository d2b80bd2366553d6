-- The lowest transaction of each order in the register.
SELECT DISTINCT ON (order_id) * FROM payment_register ORDER BY order_id, txn_id

SELECT file_name, payment_register.* FROM payment_register JOIN (${staged_orders}) USING (order_id)

SELECT file_name, bill_no, order_id, is_internet, is_paid, inet_amount
FROM (${staged_orders}) JOIN bills USING (order_id)

SELECT notice_id, order_id, 2 AS new_status FROM (${order_bill_lookup}) WHERE result <> 'ambiguous'

SELECT bill_no, old_status, 2 AS status, count(*) AS notice_count, min(notice_id) AS first_notice_id
FROM (SELECT * RENAME (status AS old_status) FROM (${order_bill_lookup}))
WHERE result = 'found' AND coalesce(old_status, 0) < 2
GROUP BY bill_no, old_status

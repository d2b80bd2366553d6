-- Common table expressions: the bill lines and the receipt lines of each order, with their codes.
billed AS (
    SELECT order_id, bill_items.*, nullif(regexp_extract(item_name, '^\d+'), '') AS code
    FROM bill_items JOIN bills USING (bill_no)
),
receipted AS (
    SELECT DISTINCT order_id, notice_items.*, nullif(regexp_extract(item_name, '^\d+'), '') AS code
    FROM notice_items JOIN notices USING (txn_id)
)

SELECT
    date_trunc('hour', payment_ts) AS hour_start,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS takings
FROM (
    SELECT *
    FROM notices
    WHERE payment_ts IS NOT NULL
    QUALIFY txn_id IS NULL OR notice_id = min(notice_id) OVER (PARTITION BY txn_id)
)
GROUP BY hour_start

SELECT
    received_at::DATE AS received_day,
    count(*) FILTER (age <= 60) AS files_kept,
    count(*) FILTER (age > 60) AS files_expired,
    sum(if(age <= 60, octet_length(content), 0))::BIGINT AS bytes_kept,
    sum(if(age > 60, octet_length(content), 0))::BIGINT AS bytes_expired
FROM (
    SELECT *, date_sub('hour', received_at, max(received_at) OVER ()) // 24 AS age FROM inbox_files
)
GROUP BY received_day

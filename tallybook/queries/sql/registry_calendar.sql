WITH
calendar AS (
    SELECT unnest(generate_series(min(registry_date), max(registry_date), INTERVAL 1 DAY))::DATE
        AS registry_date
    FROM payment_register
),
days AS (
    SELECT
        registry_date,
        count(txn_id) AS payments,
        count(*) FILTER (payment_ts::DATE < registry_date) AS late_payments,
        (max(registry_date - payment_ts::DATE) FILTER (payment_ts::DATE < registry_date))::INTEGER
            AS max_delay_days,
        sum(count(txn_id)) OVER (ORDER BY registry_date) AS so_far
    FROM calendar LEFT JOIN payment_register USING (registry_date)
    GROUP BY registry_date
)
SELECT * EXCLUDE (so_far),
    if(payments > 0, 0, count(*) OVER (PARTITION BY so_far) - 1)::INTEGER AS gap_days
FROM days

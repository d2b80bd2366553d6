SELECT
    trim(payment_type, ' ') AS payment_type,
    count(*) AS payments,
    if(count(DISTINCT amount) > 1, regr_intercept(amount - net_amount, amount), NULL) AS fixed_fee,
    if(count(DISTINCT amount) > 1, regr_slope(amount - net_amount, amount), NULL) AS fee_rate
FROM payment_register
WHERE currency = 'RUB'
    AND amount IS NOT NULL AND net_amount IS NOT NULL AND payment_type IS NOT NULL
GROUP BY 1

SELECT
    txn_id,
    tariff.payment_type,
    amount,
    (amount - net_amount)::DECIMAL(28, 2) AS fee,
    try_cast(fixed_fee + fee_rate * amount AS DECIMAL(28, 2)) AS tariff_fee,
    (fee - tariff_fee)::DECIMAL(28, 2) AS excess
FROM payment_register p
JOIN (${fee_tariff_fit}) tariff ON tariff.payment_type = trim(p.payment_type, ' ')
WHERE currency = 'RUB' AND excess > 1 AND excess > 0.25 * abs(tariff_fee)

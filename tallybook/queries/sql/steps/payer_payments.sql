-- The payments that have a payer.
SELECT *, lower(trim(string_split(client_id, ' #')[1], ' ')) AS payer
FROM payment_register
WHERE contains(client_id, ' #') AND payer <> ''

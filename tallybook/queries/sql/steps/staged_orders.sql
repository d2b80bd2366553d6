-- The distinct orders of each staged payment file.
SELECT DISTINCT file_name, try_cast(entry AS INTEGER)::BIGINT AS order_id
FROM (${order_entries})
WHERE regexp_full_match(entry, ' *[+-]?[0-9]+ *')

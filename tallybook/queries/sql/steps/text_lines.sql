-- The numbered lines of `texts`.
SELECT file_name, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, charset
FROM (SELECT *, string_split_regex(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS parts FROM texts)

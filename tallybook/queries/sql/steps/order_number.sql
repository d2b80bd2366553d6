-- An expression: the order that the loader reads from `client_id`.
try_cast(regexp_extract(client_id, '(?:^| #) *([+-]?[0-9]+) *$', 1) AS INTEGER)::BIGINT

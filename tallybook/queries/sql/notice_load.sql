WITH turns AS (${name_turns}), ${inbox_load}
SELECT * FROM notices UNION ALL BY NAME SELECT * FROM new_notices

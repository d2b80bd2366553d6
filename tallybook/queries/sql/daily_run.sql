WITH turns AS (${name_turns}), ${inbox_load}
SELECT * FROM (${bills_after_load})

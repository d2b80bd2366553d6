-- The receipt lines that the inbox adds, without their ids, which are free to choose.
WITH turns AS (${name_turns}), ${inbox_load}
SELECT * FROM new_items

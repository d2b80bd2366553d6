-- Each notice in `lines` with its six values as written.
SELECT
    file_name,
    opened_at AS line_no,
    list_transform([1, 2, 3, 4, 5, 6], lambda i: stated[list_position(labels, i)]) AS cut,
    list_sort(labels) <> [1, 2, 3, 4, 5, 6] AS bad_labels
FROM (
    SELECT
        file_name,
        opened_at,
        list(label ORDER BY line_no) AS labels,
        list(stated ORDER BY line_no) AS stated
    FROM (${letter_lines})
    WHERE label IS NOT NULL AND opened_at IS NOT NULL
    GROUP BY ALL
)

-- The typed fields `f` of the staged files that `layout` describes; null for a wrong layout.
SELECT file_name, line_no, CASE WHEN len(cut) = width THEN ${typed_fields} END AS f
FROM (
    SELECT *, ${quoted_cut} AS cut
    FROM staged_lines JOIN layout ON ends_with(file_name, suffix)
    WHERE line <> ''
)

-- The files that load when those in `claims` take their `turns` against the keys in `held`.
WITH RECURSIVE
sound AS MATERIALIZED (
    SELECT file_name, list(claim) AS wanted
    FROM claims
    GROUP BY file_name
    HAVING count(fault) = 0
        AND count(DISTINCT claim) = count(*)
        AND NOT bool_or(claim IN (SELECT claim FROM held WHERE claim IS NOT NULL))
),
rivals AS MATERIALIZED (
    SELECT file_name, wanted, row_number() OVER (ORDER BY turn, file_name) AS place
    FROM sound JOIN turns USING (file_name)
    WHERE file_name IN (
        SELECT file_name FROM claims SEMI JOIN sound USING (file_name)
        QUALIFY count(*) OVER (PARTITION BY claim) > 1
    )
),
walk(place, taken, refused) AS (
    SELECT 0::BIGINT, []::VARCHAR[], NULL::VARCHAR
    UNION ALL
    SELECT
        rivals.place,
        CASE WHEN list_has_any(taken, wanted) THEN taken ELSE taken || wanted END,
        CASE WHEN list_has_any(taken, wanted) THEN file_name END
    FROM walk JOIN rivals ON rivals.place = walk.place + 1
)
SELECT file_name FROM sound ANTI JOIN walk ON file_name = refused

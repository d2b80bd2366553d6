-- For each member of `ties`, the lowest member that any path of shared links reaches.
WITH RECURSIVE reach(member, lowest) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM ties
    UNION ALL
    SELECT ties.member, min(offers.lowest)
    FROM (
        SELECT link, min(lowest) AS lowest FROM reach JOIN ties USING (member) GROUP BY link
    ) offers
    JOIN ties USING (link)
    JOIN recurring.reach known ON known.member = ties.member AND offers.lowest < known.lowest
    GROUP BY ties.member
)
SELECT * FROM reach

WITH
spellings AS (
    SELECT regexp_extract(item_name, '^\d+') AS code, trim(item_name, ' ') AS plain, count(*) AS n
    FROM notice_items
    WHERE code <> ''
    GROUP BY ALL
),
articles AS (
    SELECT code, sum(n)::BIGINT AS receipt_lines, count(*) AS receipt_names,
        first(plain ORDER BY n DESC, plain) AS usual_name
    FROM spellings
    GROUP BY code
)
SELECT
    articles.*,
    count(bill_no) AS bill_lines,
    count(*) FILTER (trim(item_name, ' ') <> usual_name) AS bill_lines_differing
FROM articles LEFT JOIN bill_items ON regexp_extract(item_name, '^\d+') = code
GROUP BY ALL

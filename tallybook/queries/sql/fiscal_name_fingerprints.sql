SELECT
    bill_name, fiscal_name, md5(bill_name) AS bill_md5, md5(fiscal_name) AS fiscal_md5,
    CASE WHEN a = b THEN 'spacing' WHEN lower(a) = lower(b) THEN 'case' ELSE 'wording' END
        AS difference,
    count(*) AS mismatch_rows
FROM (
    SELECT
        *,
        regexp_replace(bill_name, '[ \t\xA0]', '', 'g') AS a,
        regexp_replace(fiscal_name, '[ \t\xA0]', '', 'g') AS b
    FROM (${name_mismatches})
)
GROUP BY ALL

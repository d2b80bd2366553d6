-- An expression: each raw field of the list `cut`, read as every type that it is well-formed for.
list_transform(
    list_transform(
        list_transform(cut, lambda raw: string_split(nullif(raw, ''), '"')),
        lambda parts: {
            given: parts IS NOT NULL,
            txt: CASE WHEN len(parts) % 2 = 1 THEN array_to_string(
                list_transform(parts, lambda part, i:
                    if(part = '' AND i % 2 = 1 AND i NOT IN (1, len(parts)), '"', part)),
                ''
            ) END
        }
    ),
    lambda v: {
        given: v.given,
        txt: v.txt,
        whole: if(regexp_full_match(v.txt, ' *[+-]?[0-9]+ *'), try_cast(v.txt AS BIGINT), NULL),
        money: if(
            regexp_full_match(v.txt, ' *[+-]?[0-9]+(\.[0-9][0-9]?0*)? *'),
            try_cast(v.txt AS DECIMAL(18, 2)),
            NULL
        ),
        qty: if(
            regexp_full_match(v.txt, ' *[+-]?[0-9]+(\.[0-9][0-9]?[0-9]?0*)? *'),
            try_cast(v.txt AS DECIMAL(18, 3)),
            NULL
        ),
        ts: if(
            regexp_full_match(v.txt, ' *(\d\d\.\d\d\.\d{4}|\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d *'),
            try_strptime(trim(v.txt, ' '), ['%d.%m.%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']),
            NULL
        ),
        dt: if(
            regexp_full_match(v.txt, ' *\d\d\.\d\d\.\d{4} *'),
            try_strptime(trim(v.txt, ' '), '%d.%m.%Y')::DATE,
            NULL
        )
    }
)

-- An expression: `line` cut at each `separator` outside quoting; null if quoting stays open.
CASE WHEN len(string_split(line, '"')) % 2 = 1 THEN string_split(
    array_to_string(
        list_transform(string_split(line, '"'), lambda part, i:
            if(i % 2 = 1, replace(part, separator, chr(10)), part)),
        '"'
    ),
    chr(10)
) END

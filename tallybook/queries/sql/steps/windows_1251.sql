-- An expression: `content` read as Windows-1251. The literal is the code page from 0x80 to 0xBF.
coalesce(array_to_string(
    list_transform(
        list_transform(regexp_extract_all(hex(content), '..'), lambda h: ('0x' || h)::INTEGER),
        lambda b: CASE
            WHEN b < 128 THEN chr(b)
            WHEN b >= 192 THEN chr(unicode('А') + b - 192)
            ELSE (
                'ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—' || chr(65533) || '™љ›њќћџ' || chr(160)
                || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173) || '®Ї°±Ііґµ¶·ё№є»јЅѕї'
            )[b - 127]
        END
    ),
    ''
), '')

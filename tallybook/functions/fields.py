"""Field parsing for registries, notices and staged files.

A double quote anywhere in a field toggles quoting and is dropped; inside quotes, a doubled quote is
an escaped quote. Empty fields are null. Strings keep their spaces, while all other types may be
space-padded but must otherwise match their format exactly: Spark's casts alone would round
``1.505`` to the money scale and parse ``2024`` as a timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

_DOTTED_DATE_PATTERN = r"(\d\d)\.(\d\d)\.((?!0000)\d{4})"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Unquote each quoted section, keeping one quote between adjacent sections (an escaped quote).
_UNQUOTE_SQL = """
    raw -> CASE
        WHEN raw = '' THEN NULL
        WHEN NOT contains(raw, '"') THEN raw
        WHEN regexp_count(raw, '"') % 2 = 0 THEN regexp_replace(raw, '"([^"]*)"(?=("?))', '$1$2')
    END
"""


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case LongType() | IntegerType():
            return r"[+-]?\d+"
        case DecimalType(scale=scale):
            return rf"[+-]?\d+(?:\.\d{{1,{scale}}}0*)?"
        case DateType():
            return _DOTTED_DATE_PATTERN
        case TimestampNTZType():
            return f"(?:{_DOTTED_DATE_PATTERN}|{_ISO_DATE_PATTERN}) {_TIME_PATTERN}"
    raise TypeError(f"no field syntax for {data_type.simpleString()}")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse unquoted ``text`` as ``data_type``; return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    is_well_formed = text.rlike(rf"^ *{_get_type_pattern(data_type)} *\z")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        text = F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(is_well_formed, text.try_cast(data_type.simpleString()))


def parse_fields_by_position(
    df: DataFrame, raw_fields: Column, schema: StructType
) -> DataFrame:
    """Add the columns of ``schema``, parsed by position from the string array ``raw_fields``.

    Missing and malformed fields become null. Malformed ones also set the added ``malformed`` flag.
    """
    parsed_columns = {
        field.name: parse_value(F.expr(f"get(texts, {i})"), field.dataType)
        for i, field in enumerate(schema)
    }
    malformed_checks = (
        f"get(fields, {i}) <> '' AND {name} IS NULL"
        for i, name in enumerate(schema.names)
    )
    return (
        df.withColumn("fields", raw_fields)
        .withColumn("texts", F.expr(f"transform(fields, {_UNQUOTE_SQL})"))
        .withColumns(parsed_columns)
        .withColumn("malformed", F.expr(f"({' OR '.join(malformed_checks)}) IS TRUE"))
        .drop("fields", "texts")
    )


def parse_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`parse_fields_by_position`, but replace the raw columns named in ``schema``."""
    return parse_fields_by_position(df, F.array(*schema.names), schema)


def strip_separator_spaces(line: Column) -> Column:
    """Remove the single optional space after each semicolon in a registry line."""
    return F.replace(line, F.lit("; "), F.lit(";"))


def registry_fields(line: Column) -> Column:
    """Split a registry line into fields on every semicolon, even inside quotes."""
    return F.split(strip_separator_spaces(line), ";")


def split_outside_quotes(line: Column, separator: str) -> Column:
    """Split a delimited line into raw fields; return null if its quotes are unbalanced."""
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'((?:[^{separator_pattern}"]++|"[^"]*+")*+){separator_pattern}'
    return F.when(~line.contains('"'), F.split(line, separator_pattern)).when(
        F.regexp_count(line, F.lit('"')) % 2 == 0,
        F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(field_pattern)),
    )

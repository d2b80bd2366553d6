"""Test field parsing and identifier extraction. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallybook.functions import fields, identifiers
from tallybook.schemas import BIGINT, DATE, MONEY, QUANTITY, TEXT, TIME, schema_of
from tests.support import make_df

MALFORMED = "malformed"

PARSE_CASES = {
    BIGINT: {
        "007": 7,
        " +7 ": 7,
        '"-7"': -7,
        '1""2': 12,
        "9223372036854775807": 2**63 - 1,
        "": None,
        **dict.fromkeys(
            ["9223372036854775808", "9.7", "1e3", "1_0", "٧", "7\t"], MALFORMED
        ),
        **dict.fromkeys(["7\r", "7\n", " ", '""', '"7', "+"], MALFORMED),
    },
    MONEY: {
        "1.500": Decimal("1.50"),
        "-3": Decimal("-3.00"),
        "0" * 50 + "1.5" + "0" * 50: Decimal("1.50"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["1.505", "1.", ".5", "1,5", "1e2", "10000000000000000"], MALFORMED
        ),
    },
    QUANTITY: {"1.125": Decimal("1.125"), "1.1255": MALFORMED},
    TIME: {
        "29.02.2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2024-03-31 02:30:00 ": datetime(2024, 3, 31, 2, 30),
        **dict.fromkeys(
            ["29.02.2023 10:00:00", "2024-03-05T10:00:00", "2024-03-05"], MALFORMED
        ),
        **dict.fromkeys(
            ["05.03.2024 24:00:00", "5.3.2024 10:00:00", "2024"], MALFORMED
        ),
        **dict.fromkeys(["05.03.2024 10:00:60", "0000-01-01 00:00:00"], MALFORMED),
    },
    DATE: {
        "05.03.2024": date(2024, 3, 5),
        "2024-03-05": MALFORMED,
        "31.04.2024": MALFORMED,
    },
    TEXT: {
        " a ": " a ",
        '""': "",
        'a"b"c': "abc",
        'a""""b': 'a"b',
        '1/2"': MALFORMED,
        "": None,
    },
}


def make_samples_df(spark, samples):
    return make_df(
        spark, schema_of(sample=TEXT), ({"sample": sample} for sample in samples)
    )


def apply_to_samples(spark, function, samples):
    return dict(
        make_samples_df(spark, samples)
        .select("sample", function(F.col("sample")))
        .collect()
    )


def split_line_reference(line):
    """Split a line into fields one character at a time. Return None if a quote is unclosed."""
    tokens = [None]
    in_quotes = False
    after_closing_quote = False
    for character in line:
        if character == ";" and not in_quotes:
            tokens.append(None)
        elif character == '"':
            tokens[-1] = (tokens[-1] or "") + ('"' if after_closing_quote else "")
            in_quotes = not in_quotes
        else:
            tokens[-1] = (tokens[-1] or "") + character
        after_closing_quote = character == '"' and not in_quotes
    return None if in_quotes else tokens


@pytest.mark.parametrize(
    "data_type", PARSE_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_values_are_parsed_strictly(spark, data_type):
    cases = PARSE_CASES[data_type]
    parsed_df = fields.parse_fields_by_position(
        make_samples_df(spark, cases), F.array("sample"), schema_of(v=data_type)
    )
    assert {
        row.sample: MALFORMED if row.malformed else row.v for row in parsed_df.collect()
    } == cases


def test_quoting_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a";', repeat=length)
    ]
    schema = schema_of(**{f"field_{index}": TEXT for index in range(8)})
    split_df = make_samples_df(spark, lines).withColumn(
        "cut", fields.split_outside_quotes(F.col("sample"), ";")
    )
    for row in fields.parse_fields_by_position(
        split_df, F.col("cut"), schema
    ).collect():
        actual = row.cut and [row[name] for name in schema.names[: len(row.cut)]]
        assert actual == split_line_reference(row.sample), row.sample


def test_splits_very_long_quoted_line(spark):
    line = '"a^b"c' * 100_000 + "^d"
    result = apply_to_samples(
        spark, lambda text: fields.split_outside_quotes(text, "^"), [line]
    )
    assert result[line] == [line[:-2], "d"]


def test_registry_fields_strips_one_space_after_each_semicolon(spark):
    line = 'a; b;  c;"d; e"; '
    assert apply_to_samples(spark, fields.registry_fields, [line]) == {
        line: ["a", "b", " c", '"d', 'e"', ""]
    }


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            identifiers.order_number,
            {
                "a #00155": 155,
                "x #1 #22": 22,
                " 77": 77,
                "a#5": None,
                "a #2147483648": None,
            },
        ),
        (
            identifiers.order_entry,
            {"x #1 #22": "1 ", '"a #007"': "007", "a#b #5": "b ", "7": None},
        ),
        (identifiers.payer, {" Ёж #1 #2": "ёж", "  #1": None, "77": None}),
        (
            identifiers.article_code,
            {"07a7": "07", " 7": None, "abc": None, "": None, "٧": None},
        ),
    ],
)
def test_identifiers(spark, function, cases):
    assert apply_to_samples(spark, function, cases) == cases

"""Parse notice headers and receipt lines from the routed lines of notice emails."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.fields import parse_fields
from tallybook.functions.logic import any_null, first_matching_case, zero_if_null
from tallybook.functions.text import strip_whitespace
from tallybook.operators.scans import FILE_KEY, forward_fill
from tallybook.provider import ITEM_PRICE_UNIT, NOTICE_AMOUNT_UNIT, NOTICE_LABELS
from tallybook.schemas import BIGINT, MONEY, NOTICE_HEADERS, QUANTITY, schema_of

# Number of independent sequences used to generate new item ids.
_NUM_ID_SEQUENCES = 65536


def _is_label(name: str) -> Column:
    """Return whether the line matches the label for header column ``name``."""
    line, label = F.col("line"), NOTICE_LABELS[name]
    if name == "amount":
        return line.like(f"{label}%{NOTICE_AMOUNT_UNIT}")
    return line.startswith(label)


def _extract_label_value(name: str) -> Column:
    """Extract the raw value of header column ``name``, or null if the line lacks its label."""
    value = F.substr("line", F.lit(len(NOTICE_LABELS[name]) + 1))
    if name == "amount":
        value = F.left(value, F.length(value) - len(NOTICE_AMOUNT_UNIT))
    return F.when(_is_label(name), value)


def _is_any_label() -> Column:
    return reduce(or_, map(_is_label, NOTICE_LABELS))


def _may_be_item() -> Column:
    return F.col("line").contains(ITEM_PRICE_UNIT)


def scan_notice_lines(routed_lines: DataFrame) -> DataFrame:
    """Select notice label and item lines, forward-filling ``opened_at`` and ``carried_txn``.

    This is the only step that needs the lines sorted. Persist the result to reuse it for both
    headers and items.
    """
    lines = routed_lines.filter(
        (F.col("doc_class") == "notice") & (_is_any_label() | _may_be_item())
    )
    fill_columns = {
        "opened_at": F.when(_is_label("notice_id"), F.col("line_no")),
        "carried_txn": _extract_label_value("txn_id"),
    }
    scanned_lines = forward_fill(lines.withColumns(fill_columns), *fill_columns)
    return scanned_lines.select(*FILE_KEY, "line_no", "line", *fill_columns)


def classify_line() -> Column:
    """Classify a scanned line as the ``order`` label, another ``label`` or a candidate ``item``."""
    return first_matching_case(
        "item", order=_is_label("order_id"), label=_is_any_label()
    )


def extract_notice_headers(routed_lines: DataFrame) -> DataFrame:
    """Scan routed lines and parse the notice headers with :func:`parse_headers`."""
    return parse_headers(scan_notice_lines(routed_lines.filter(_is_any_label())))


def notice_items(routed_lines: DataFrame) -> DataFrame:
    """Scan routed lines and parse the receipt lines with :func:`parse_items`."""
    return parse_items(
        scan_notice_lines(routed_lines.filter(_is_label("txn_id") | _may_be_item()))
    )


def extract_order_ids(scanned_lines: DataFrame) -> DataFrame:
    """Extract every ``order_id`` from scanned notice lines."""
    raw_ids = scanned_lines.filter(_is_label("order_id")).select(
        _extract_label_value("order_id").alias("order_id")
    )
    return parse_fields(raw_ids, schema_of(order_id=BIGINT)).select("order_id")


def extract_raw_headers(scanned_lines: DataFrame) -> DataFrame:
    """Return one row per notice with its six raw header values and a ``bad_labels`` flag.

    A notice spans from its ``notice_id`` line, which supplies its ``line_no``, to the next such
    line. Labels may appear in any order, but each must appear exactly once. If a label is
    duplicated, its first value is used.
    """
    first_values = [
        F.expr(f"min_by({name}, if({name} IS NULL, NULL, line_no)) AS {name}")
        for name in NOTICE_LABELS
    ]
    bad_labels = F.expr(" OR ".join(f"count({name}) <> 1" for name in NOTICE_LABELS))
    return (
        scanned_lines.filter(_is_any_label() & F.isnotnull("opened_at"))
        .withColumns({name: _extract_label_value(name) for name in NOTICE_LABELS})
        .groupBy(*FILE_KEY, "opened_at")
        .agg(*first_values, bad_labels.alias("bad_labels"))
        .withColumnRenamed("opened_at", "line_no")
    )


def parse_headers(scanned_lines: DataFrame) -> DataFrame:
    """Parse each notice header into a typed row, with any validation error in ``fault``."""
    fault = first_matching_case(
        bad_labels=F.col("bad_labels"),
        bad_value=F.col("malformed"),
        missing_value=F.isnull("notice_id"),
    )
    return parse_fields(extract_raw_headers(scanned_lines), NOTICE_HEADERS).select(
        "file_name", "line_no", *NOTICE_HEADERS.names, fault.alias("fault")
    )


def extract_raw_items(scanned_lines: DataFrame) -> DataFrame:
    """Split each receipt line, ``<name> <qty>*<price> <currency unit>``, into raw string fields.

    ``txn_id`` is the nearest preceding transaction id in the file. Item names may contain spaces,
    asterisks and the currency unit (``ITEM_PRICE_UNIT``), so the line is split from the right: at
    the last unit, the last asterisk before it and the last space before that. A single regex for
    all three would backtrack for minutes on a long line of free text.
    """

    def substring_before_last(column: str, delimiter: str) -> Column:
        return F.regexp_extract(column, f"(?s)^(.*){re.escape(delimiter)}", 1)

    return (
        scanned_lines.filter(_may_be_item() & ~_is_any_label())
        .withColumn("to_price", substring_before_last("line", ITEM_PRICE_UNIT))
        .withColumn("to_qty", substring_before_last("to_price", "*"))
        .filter("contains(to_qty, ' ')")
        .select(
            "file_name",
            "line_no",
            F.col("carried_txn").alias("txn_id"),
            strip_whitespace(substring_before_last("to_qty", " ")).alias("item_name"),
            strip_whitespace(F.substring_index("to_qty", " ", -1)).alias("qty"),
            strip_whitespace(F.substring_index("to_price", "*", -1)).alias("price"),
        )
    )


def parse_items(scanned_lines: DataFrame) -> DataFrame:
    """Parse each receipt line into a typed row, with any validation error in ``fault``.

    Quotes are stripped from item names unless escaped with a backslash.
    """
    unquoted_name = F.regexp_replace("item_name", r'\\(")|"', "$1")
    raw_items = extract_raw_items(scanned_lines).withColumns(
        {"no_txn": F.isnull("txn_id"), "item_name": F.nullif(unquoted_name, F.lit(""))}
    )
    fault = first_matching_case(
        no_txn=F.col("no_txn"),
        bad_value=F.col("malformed"),
        missing_value=any_null(["txn_id", "item_name"]),
    )
    return parse_fields(
        raw_items, schema_of(txn_id=BIGINT, qty=QUANTITY, price=MONEY)
    ).select(
        "file_name",
        "line_no",
        "txn_id",
        "item_name",
        "qty",
        "price",
        fault.alias("fault"),
    )


def assign_item_ids(
    items: DataFrame, key_columns: list[str], stored_items: DataFrame
) -> DataFrame:
    """Add a unique ``item_id`` greater than every stored id.

    ``key_columns`` must uniquely identify each item. Items are hash-partitioned into interleaved
    sequences that increment independently. This leaves gaps in the ids, but avoids a global sort
    and is deterministic across task retries.
    """
    max_stored_id = stored_items.select(zero_if_null(F.max("item_id"))).scalar()
    sequence_window = Window.partitionBy("series").orderBy(key_columns)
    row_index = (F.row_number().over(sequence_window) - 1).cast("bigint")
    return (
        items.withColumn(
            "series", F.pmod(F.xxhash64(*key_columns), F.lit(_NUM_ID_SEQUENCES))
        )
        .withColumn("item_id", row_index * _NUM_ID_SEQUENCES + F.col("series") + 1)
        .withColumn("item_id", F.col("item_id") + max_stored_id)
        .drop("series")
    )

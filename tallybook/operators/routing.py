"""Classify documents of any length and extract their registry dates from line-level input."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.fields import parse_value
from tallybook.functions.logic import first_matching_case
from tallybook.operators.scans import BLOCK_KEY, FILE_KEY, with_block
from tallybook.provider import (
    DEFAULT_PROVIDER,
    NOTICE_LABELS,
    NOTICE_MARKER,
    PAYMENT_DATE_LABEL,
    REFUND_DATE_LABEL,
    Provider,
)
from tallybook.schemas import DATE

DATE_LABELS = (PAYMENT_DATE_LABEL, REFUND_DATE_LABEL)


def detect_markers(text: Column, provider: Provider) -> tuple[Column, Column, Column]:
    """Return flags for the payment, refund and notice markers in a line or a full document."""
    return (
        text.contains(provider.payment_marker),
        text.contains(provider.refund_marker),
        text.contains(NOTICE_MARKER),
    )


def classify_document(
    has_payments: Column, has_refunds: Column, has_notice: Column
) -> Column:
    """Assign a single document class, in order of precedence: payments, refunds, notice, empty."""
    return first_matching_case(
        "empty", payments=has_payments, refunds=has_refunds, notice=has_notice
    )


def extract_date_text(line: Column, labels: Sequence[str] = DATE_LABELS) -> Column:
    """Extract the raw date string from a date line; return null for any other line."""
    is_date_line = reduce(or_, (line.contains(label) for label in labels))
    return F.when(is_date_line, F.trim(F.split_part(line, F.lit(": "), F.lit(2))))


def classify_files(
    lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Count the marker lines in each file and assign its ``doc_class``."""
    is_payment, is_refund, is_notice = detect_markers(F.col("line"), provider)
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_payment).alias("payment_lines"),
        F.count_if(is_refund).alias("refund_lines"),
        F.bool_or(is_notice).alias("has_notice"),
    )
    return counts.withColumn(
        "doc_class",
        classify_document(
            F.col("payment_lines") > 0, F.col("refund_lines") > 0, F.col("has_notice")
        ),
    )


def extract_registry_dates(lines: DataFrame) -> DataFrame:
    """Extract the registry date of each file with date lines, flagging conflicts and bad dates."""
    dates = (
        lines.select("file_name", extract_date_text(F.col("line")).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("date_lines"),
            F.count_distinct("value").alias("date_values"),
            F.min(parse_value(F.col("value"), DATE)).alias("day"),
        )
    )
    has_conflict = F.col("date_values") > 1
    return dates.select(
        "file_name",
        "date_lines",
        "date_values",
        first_matching_case(
            "ok", conflict=has_conflict, malformed=F.isnull("day")
        ).alias("result"),
        F.when(~has_conflict, F.col("day")).alias("registry_date"),
    )


def route_lines(lines: DataFrame, provider: Provider = DEFAULT_PROVIDER) -> DataFrame:
    """Add ``block`` and the file's ``doc_class``, ``registry_date`` and ``bad_date`` to each line.

    File metadata is aggregated per block, merged per file and joined back on the block key. This
    avoids skew: the lines of a large file are never shuffled to a single task.
    """
    is_payment, is_refund, is_notice = detect_markers(F.col("line"), provider)
    date_text = extract_date_text(F.col("line"))
    parsed_date = parse_value(date_text, DATE)
    aggregations = {
        "has_payments": (F.bool_or, is_payment),
        "has_refunds": (F.bool_or, is_refund),
        "has_notice": (F.bool_or, is_notice),
        "no_real_day": (F.bool_or, date_text.isNotNull() & parsed_date.isNull()),
        "first_day": (F.min, parsed_date),
        "last_day": (F.max, parsed_date),
    }
    lines_with_block = with_block(lines)
    file_window = Window.partitionBy(FILE_KEY)
    file_aggregates = {
        name: agg_fn(name).over(file_window)
        for name, (agg_fn, _) in aggregations.items()
    }
    doc_class = classify_document(
        F.col("has_payments"), F.col("has_refunds"), F.col("has_notice")
    )
    routes = (
        lines_with_block.groupBy(BLOCK_KEY)
        .agg(
            *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregations.items())
        )
        .withColumns(
            {**file_aggregates, "many_blocks": F.count("*").over(file_window) > 1}
        )
        .withColumn(
            "bad_date", F.expr("no_real_day OR first_day IS DISTINCT FROM last_day")
        )
        .select(
            *BLOCK_KEY,
            doc_class.alias("doc_class"),
            F.expr("if(bad_date, NULL, first_day) AS registry_date"),
            "bad_date",
            "many_blocks",
        )
    )
    return lines_with_block.repartition(*BLOCK_KEY).join(routes, BLOCK_KEY)


def find_misrouted_lines(
    routed_lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Find lines that are never loaded because their apparent class differs from their file's."""
    line = F.col("line")
    doc_class = F.col("doc_class")
    contains_shop = line.contains(provider.shop)
    looks_like_notice = line.startswith(NOTICE_LABELS["notice_id"])
    looks_like_refund = line.contains(provider.refund_marker) & ~contains_shop
    looks_like_payment = contains_shop & line.contains(";")
    inferred_class = first_matching_case(
        notice=looks_like_notice & doc_class.isin("payments", "refunds"),
        refund=looks_like_refund & (doc_class == "payments"),
        payment=looks_like_payment & (doc_class != "payments"),
    )
    return (
        routed_lines.filter(looks_like_notice | looks_like_refund | looks_like_payment)
        .select(
            "file_name",
            "line_no",
            "line",
            "doc_class",
            inferred_class.alias("looks_like"),
        )
        .filter("looks_like IS NOT NULL")
    )

"""Pair each purchase's differently named bill and receipt lines one-to-one.

The name report compares every bill line with every receipt line, so two variants of an article
would appear to swap names. This module pairs exact name matches first, then the remaining lines in
line order. Both steps match on row number, which avoids a Cartesian product within a purchase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import lookup_join, union_all
from tallybook.operators.sales import POOL_KEY, PURCHASE_KEY, Sales
from tallybook.operators.scans import with_running_totals
from tallybook.sources.scratch import checkpoint, materialize

_GROUP_KEYS = ["order_id", "code", "qty"]


def pair_lines(sales: Sales, min_order: int | None = None) -> DataFrame:
    """Pair the bill and receipt lines that remain after excluding exact name matches."""
    lines = _get_coded_order_lines(sales.from_order(min_order))
    surplus_name_lines = checkpoint(
        lookup_join(
            lines, _find_surplus_names(lines), *_GROUP_KEYS, "name", how="inner"
        )
    )
    unmatched_lines = _with_position(surplus_name_lines, *_GROUP_KEYS, "name").filter(
        "position > equal_pairs"
    )
    return (
        _with_position(unmatched_lines.drop("position"), *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "position")
        .agg(
            *(F.max(name).alias(name) for name in ("item_id", "bill_no", "item_no")),
            F.expr("max(if(billed, item_name, NULL)) AS bill_name"),
            F.expr("max(if(billed, NULL, item_name)) AS fiscal_name"),
        )
        .dropna(subset=["item_id", "bill_no"])
        .drop("code", "qty", "position")
    )


def _get_coded_order_lines(sales: Sales) -> DataFrame:
    """Return the bill and receipt lines that have an article code, keyed by order."""
    line_columns = ["code", "qty", "item_name"]
    sides = [
        sales.lines_by_order().selectExpr(
            "order_id", *line_columns, "bill_no", "item_no", "true AS billed"
        ),
        sales.receipt_lines().selectExpr(
            "if(shared, NULL, pool) AS order_id",
            *line_columns,
            *POOL_KEY,
            "item_id",
            "false AS billed",
        ),
    ]
    coded_lines = materialize(
        union_all(sides).filter("code IS NOT NULL AND qty IS NOT NULL")
    )
    lines = coded_lines.withColumn("name", F.trim("item_name"))
    if lines.filter("shared").isEmpty():
        return lines.drop(*POOL_KEY)
    return union_all(
        [lines.filter("shared IS NOT TRUE"), _get_shared_pool_candidates(lines, sales)]
    ).drop(*POOL_KEY)


def _get_shared_pool_candidates(lines: DataFrame, sales: Sales) -> DataFrame:
    """Return each order's candidate receipt lines from shared pools.

    An order with n bill lines for a purchase can only match the first n receipt lines per name.
    """
    shared_receipt_lines = _with_position(
        lines.filter("shared").drop("order_id"), *PURCHASE_KEY, "name"
    )
    bill_line_counts = lines.filter("billed").groupBy(_GROUP_KEYS).count()
    return (
        bill_line_counts.join(sales.order_pools().filter("shared"), "order_id")
        .withColumn("position", F.expr("explode(sequence(1, count))"))
        .join(shared_receipt_lines, [*PURCHASE_KEY, "position"])
        .select(lines.columns)
    )


def _find_surplus_names(lines: DataFrame) -> DataFrame:
    """Find names with unequal bill and receipt line counts, in groups with a surplus on both sides.

    ``equal_pairs`` is the number of exact matches for the name.
    """
    unbalanced_names = (
        lines.groupBy(*_GROUP_KEYS, "name")
        .agg(
            F.expr("count_if(billed) AS on_bills"),
            F.expr("count_if(NOT billed) AS on_receipts"),
        )
        .filter("on_bills <> on_receipts")
    )
    pairable_groups = (
        unbalanced_names.groupBy(_GROUP_KEYS)
        .agg(
            F.expr(
                "any(on_bills > on_receipts) AND any(on_bills < on_receipts) AS is_open"
            )
        )
        .filter("is_open")
    )
    return lookup_join(
        unbalanced_names, pairable_groups, *_GROUP_KEYS, how="inner"
    ).selectExpr(*_GROUP_KEYS, "name", "least(on_bills, on_receipts) AS equal_pairs")


def _with_position(lines: DataFrame, *keys: str) -> DataFrame:
    """Add ``position``, a 1-based row number per key and side.

    Receipt lines are ordered by item ID, and bill lines by bill and item number.
    """
    line_order = ["item_id", "bill_no", F.asc_nulls_last("item_no"), "item_name"]
    return with_running_totals(
        lines, [*keys, "billed"], line_order, {"position": F.lit(1)}
    )

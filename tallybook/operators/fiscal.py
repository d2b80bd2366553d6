"""Reconcile item names on bills with those on their fiscal receipts.

A bill line matches a receipt line if they belong to the same order (via the bill and a notice) and
have the same article code and quantity. Bill lines are joined to the distinct receipt names for
each purchase rather than to every receipt line, so lines with equal names are never paired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import first_matching_case
from tallybook.operators.joins import lookup_join
from tallybook.operators.sales import PURCHASE_KEY, Sales
from tallybook.provider import FIRST_FISCAL_ORDER
from tallybook.schemas import RENAMES

_REPORT_COLUMNS = [
    "bill_name",
    "fiscal_name",
    "order_id",
    "bill_no",
    "txn_id",
    "item_no",
    "pos_code",
]


def name_mismatches(
    sales: Sales,
    min_order: int | None = None,
    *,
    same_price: bool = False,
    payment_system: int | None = None,
) -> DataFrame:
    """Report bill lines whose item name differs on the receipt, sorted by order id.

    Returns one row per combination of bill line, notice and receipt line.

    Args:
        min_order: the lowest order id to include.
        same_price: also require equal prices when matching lines.
        payment_system: include only bills with this ``ps_id``.
    """
    sales = sales.from_order(min_order)
    if payment_system is not None:
        sales = sales.paid_through(payment_system)
    return _build_mismatch_rows(sales, same_price).orderBy(
        "order_id", F.asc_nulls_last("pos_code")
    )


def register_mismatch_function(
    sales: Sales, name: str = "fiscal_name_mismatch"
) -> None:
    """Register the mismatch report as the temporary SQL table function ``name([min_order])``."""
    mismatches = _build_mismatch_rows(sales, same_price=False)
    mismatches.createOrReplaceTempView(f"{name}_rows")
    mismatches.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(min_order BIGINT DEFAULT NULL) RETURNS TABLE
        RETURN
            SELECT {", ".join(_REPORT_COLUMNS)}
            FROM {name}_rows
            WHERE order_id >= coalesce(min_order, {FIRST_FISCAL_ORDER})
            ORDER BY order_id, pos_code NULLS LAST
    """)


def fingerprint_name_mismatches(
    sales: Sales, min_order: int | None = None
) -> DataFrame:
    """Return distinct pairs of mismatched names, with MD5 hashes to reveal invisible differences."""

    def remove_whitespace(column: str) -> Column:
        return F.translate(column, " \t\u00a0", "")

    bill_name = remove_whitespace("bill_name")
    fiscal_name = remove_whitespace("fiscal_name")
    mismatch_type = first_matching_case(
        "wording",
        spacing=bill_name == fiscal_name,
        case=F.lower(bill_name) == F.lower(fiscal_name),
    )
    return (
        _find_misnamed_lines(sales.from_order(min_order), PURCHASE_KEY)
        .groupBy("bill_name", "fiscal_name")
        .agg(F.expr("sum(bill_repeats * receipt_rows) AS mismatch_rows"))
        .select(
            "bill_name",
            "fiscal_name",
            F.md5("bill_name").alias("bill_md5"),
            F.md5("fiscal_name").alias("fiscal_md5"),
            mismatch_type.alias("difference"),
            "mismatch_rows",
        )
    )


def resolve_item_names(sales: Sales, min_order: int | None = None) -> DataFrame:
    """Select a ``new_name`` for each mismatched bill item from its last row in the report."""
    report_order = F.struct(
        F.isnull("pos_code").alias("unplaced"), "pos_code", "last_txn", "fiscal_name"
    )
    return (
        _find_misnamed_lines(sales.from_order(min_order), PURCHASE_KEY)
        .filter("item_no IS NOT NULL")
        .groupBy("bill_no", "item_no", "order_id")
        .agg(
            F.max(report_order).alias("last"),
            F.count_distinct("fiscal_name").alias("candidates"),
        )
        .selectExpr(
            "* EXCEPT (last)", "last.last_txn AS txn_id", "last.fiscal_name AS new_name"
        )
    )


def rename_lines(bill_items: DataFrame, resolved_names: DataFrame) -> DataFrame:
    """Apply resolved names to ``bill_items``, adding a ``renamed`` flag and the log columns."""
    return lookup_join(bill_items, resolved_names, "bill_no", "item_no").withColumns(
        {
            "old_name": F.when(F.isnotnull("new_name"), F.col("item_name")),
            "item_name": F.coalesce("new_name", "item_name"),
            "renamed": F.expr(
                "new_name IS NOT NULL AND new_name IS DISTINCT FROM item_name"
            ),
        }
    )


def rename_log(renamed_lines: DataFrame) -> DataFrame:
    """Return one log row for each line changed by :func:`rename_lines`."""
    return renamed_lines.filter("renamed").select(RENAMES.names)


def _get_receipt_names(sales: Sales) -> DataFrame:
    _, receipt_lines = sales.both_sides()
    return receipt_lines.withColumnRenamed("item_name", "fiscal_name")


def _find_misnamed_lines(sales: Sales, join_keys: list[str]) -> DataFrame:
    """Return one row per bill line and distinct mismatched receipt name for the same purchase."""
    receipt_names = (
        _get_receipt_names(sales)
        .groupBy(*join_keys, "fiscal_name")
        .agg(
            F.max("txn_id").alias("last_txn"),
            F.sum("receipt_repeats").alias("receipt_rows"),
        )
    )
    bill_lines, _ = sales.both_sides()
    return (
        bill_lines.withColumn("bill_name", F.trim("item_name"))
        .join(receipt_names, join_keys)
        .filter("bill_name <> trim(fiscal_name)")
    )


def _build_mismatch_rows(sales: Sales, same_price: bool) -> DataFrame:
    join_keys = [*PURCHASE_KEY, "price"] if same_price else PURCHASE_KEY
    receipts = _get_receipt_names(sales).select(
        *join_keys, "fiscal_name", "txn_id", "receipt_repeats"
    )
    return (
        _find_misnamed_lines(sales, join_keys)
        .join(receipts, [*join_keys, "fiscal_name"])
        .withColumn(
            "notice_no", F.expr("explode(sequence(1, bill_repeats * receipt_repeats))")
        )
        .select(*_REPORT_COLUMNS, "price")
    )

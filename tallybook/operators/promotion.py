"""Mark the bills of notified web orders as paid and build status messages for the web shop.

An order maps to a bill through its single ``web_orders`` row. An order with multiple rows, even
exact duplicates, is ambiguous: its notices promote no bills and produce no messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import first_matching_case, is_true, zero_if_null
from tallybook.operators.joins import lookup_join
from tallybook.provider import PAID_STATUS


def is_awaiting_promotion() -> Column:
    """Return whether a bill's status is null or below ``PAID_STATUS``."""
    return F.expr(f"status IS NULL OR status < {PAID_STATUS}")


def map_orders_to_bills(web_orders: DataFrame) -> DataFrame:
    """Return each order's row count as ``web_rows`` and, if that count is 1, its ``bill_no``."""
    return web_orders.groupBy("order_id").agg(
        F.count("*").alias("web_rows"),
        F.expr("if(count(*) = 1, max(bill_no), NULL) AS bill_no"),
    )


def resolve_orders(notices: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Add ``web_rows`` and ``bill_no`` to each notice."""
    resolved_notices = lookup_join(notices, map_orders_to_bills(web_orders), "order_id")
    return resolved_notices.withColumn("web_rows", zero_if_null("web_rows"))


def flag_ambiguous_orders(resolved_notices: DataFrame) -> DataFrame:
    """Set ``fault`` to ``ambiguous_order`` on otherwise valid notices with an ambiguous order."""
    ambiguous_fault = F.when(F.col("web_rows") > 1, "ambiguous_order")
    return resolved_notices.withColumn("fault", F.coalesce("fault", ambiguous_fault))


def ambiguous_notices(resolved_notices: DataFrame) -> DataFrame:
    """Return the notices that are errors because their order is ambiguous."""
    return resolved_notices.filter("web_rows > 1").select(
        "notice_id", "order_id", "web_rows"
    )


def build_status_messages(resolved_notices: DataFrame) -> DataFrame:
    """Build one status message per unambiguous notice, whether or not it changes a bill."""
    return resolved_notices.filter("web_rows <= 1").select(
        "notice_id", "order_id", F.lit(PAID_STATUS).alias("new_status")
    )


def promote_bills(bills: DataFrame, resolved_notices: DataFrame) -> DataFrame:
    """Mark notified bills as paid and add a ``promoted`` flag. A status is never downgraded."""
    notified_bills = resolved_notices.filter("bill_no IS NOT NULL").selectExpr(
        "bill_no", "true AS has_notice"
    )
    return (
        bills.join(notified_bills.distinct(), "bill_no", "left")
        .withColumn("promoted", is_true(F.col("has_notice") & is_awaiting_promotion()))
        .withColumn("status", F.expr(f"if(promoted, {PAID_STATUS}, status)"))
        .select(*bills.columns, "promoted")
    )


def look_up_bills(resolved_notices: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each resolved notice with its bill's status, or the reason the lookup failed."""
    result = first_matching_case(
        "found",
        no_order=F.isnull("order_id"),
        unknown_order=F.col("web_rows") == 0,
        ambiguous=F.col("web_rows") > 1,
        no_bill=F.isnull("bill_no"),
        unknown_bill=F.isnull("bill_exists"),
    )
    bill_statuses = bills.selectExpr("bill_no", "status", "true AS bill_exists")
    return resolved_notices.join(bill_statuses, "bill_no", "left").select(
        "notice_id", "order_id", "web_rows", result.alias("result"), "bill_no", "status"
    )


def get_first_bill_per_order(bills: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Return each order's lowest-numbered bill and whether all its web rows reference that bill."""
    first_bills = (
        bills.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("bill_no").alias("bill_no"),
            F.min_by("status", "bill_no").alias("status"),
            F.count("*").alias("bill_count"),
        )
    )
    web_order_bills = web_orders.groupBy("order_id").agg(
        F.min("bill_no").alias("web_bill"),
        F.expr(
            "count(bill_no) = count(*) AND min(bill_no) = max(bill_no) AS unanimous"
        ),
    )
    return first_bills.join(web_order_bills, "order_id", "left").select(
        *first_bills.columns, F.expr("unanimous AND web_bill = bill_no AS web_agrees")
    )


def compare_rules(
    notices: DataFrame, bills: DataFrame, web_orders: DataFrame
) -> DataFrame:
    """Return the bills on which the shop's three successive promotion rules disagree.

    For a notified order, the rules promote all of its bills, only its first bill, or the bill
    referenced in ``web_orders``.
    """
    orders = notices.filter("order_id IS NOT NULL").select("order_id").distinct()
    first_bills = bills.groupBy("order_id").agg(F.min("bill_no").alias("first_bill"))
    pending_bills = bills.filter(is_awaiting_promotion()).withColumn(
        "old_status", F.col("status")
    )
    by_web_order = promote_bills(pending_bills, resolve_orders(orders, web_orders))
    return (
        lookup_join(by_web_order, first_bills.join(orders, "order_id"), "order_id")
        .selectExpr(
            "bill_no",
            "order_id",
            "old_status AS status",
            "first_bill IS NOT NULL AS by_all_bills",
            "first_bill <=> bill_no AS by_first_bill",
            "promoted AS by_web_order",
        )
        .filter("by_all_bills <> by_first_bill OR by_all_bills <> by_web_order")
    )

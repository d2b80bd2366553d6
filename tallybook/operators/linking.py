"""Credit registered payments to the bills of their orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import is_true
from tallybook.operators.joins import lookup_join
from tallybook.provider import DEFAULT_PROVIDER, Provider


def is_awaiting_payment() -> Column:
    """Return whether a bill can be credited: an unpaid internet bill with no online payment.

    Treat a null result as false.
    """
    return F.expr("is_internet AND NOT is_paid AND inet_amount IS NULL")


def get_first_payment_per_order(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by order, keeping the one with the lowest ``txn_id``."""
    return (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("txn_id").alias("txn_id"),
            F.min_by("net_amount", "txn_id").alias("net_amount"),
            F.min_by("payment_ts", "txn_id").alias("payment_ts"),
        )
    )


def build_credit_columns(provider: Provider) -> dict[str, Column]:
    """Build the column updates for a bill joined to :func:`get_first_payment_per_order`."""
    return {
        "inet_amount": F.col("net_amount"),
        "inet_ts": F.col("payment_ts"),
        "notified": F.lit(True),
        "ps_id": F.lit(provider.payment_system),
    }


def link_bills(
    bills: DataFrame, payments: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Return ``bills`` with payments credited and a ``linked`` flag added.

    Each of an order's bills that is awaiting payment is credited the full net amount.
    """
    updates = {
        name: F.when(F.col("linked"), new_value).otherwise(F.col(name))
        for name, new_value in build_credit_columns(provider).items()
    }
    return (
        lookup_join(bills, get_first_payment_per_order(payments), "order_id")
        .withColumn("linked", is_true(is_awaiting_payment() & F.isnotnull("txn_id")))
        .withColumns(updates)
        .select(*bills.columns, "linked")
    )


def preview_link_changes(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the old and new values for each bill that linking would update.

    ``order_bills`` above 1 means that one payment is credited several times. ``stays_open`` means
    that the payment amount is null, so the next linking run picks up the bill again.
    """
    pending_bills = bills.filter(is_awaiting_payment())
    paid_orders = (
        pending_bills.groupBy("order_id")
        .agg(F.count("*").alias("order_bills"))
        .join(get_first_payment_per_order(payments), "order_id")
    )
    return lookup_join(pending_bills, paid_orders, "order_id", how="inner").selectExpr(
        "bill_no",
        "order_id",
        "txn_id",
        "net_amount AS new_amount",
        "payment_ts AS new_ts",
        "inet_ts AS old_ts",
        "notified AS old_notified",
        "ps_id AS old_ps_id",
        "order_bills",
        "net_amount IS NULL AS stays_open",
    )

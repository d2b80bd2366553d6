"""Backfill and audit the order numbers of stored payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import (
    parse_order_number,
    order_entry,
    order_number,
)
from tallybook.functions.logic import first_matching_case
from tallybook.operators.joins import lookup_join


def plan_backfill(payments: DataFrame) -> DataFrame:
    """Derive each missing ``order_id`` from the client id and report whether it can be backfilled.

    An order is assigned to only one payment: the one that already has it, or else the one with
    the lowest ``txn_id``.
    """
    unassigned_payments = payments.filter("order_id IS NULL").select(
        "txn_id", "client_id", order_number(F.col("client_id")).alias("derived_order")
    )
    assigned_orders = payments.selectExpr("order_id AS derived_order", "true AS held")
    candidate_orders = (
        unassigned_payments.groupBy("derived_order")
        .agg(F.min("txn_id").alias("first_txn"))
        .join(assigned_orders.distinct(), "derived_order", "left")
    )
    outcome = first_matching_case(
        "filled",
        bad_order=F.isnull("derived_order"),
        taken=F.col("held"),
        repeated=F.expr("txn_id > first_txn"),
    )
    return lookup_join(unassigned_payments, candidate_orders, "derived_order").select(
        *unassigned_payments.columns, outcome.alias("outcome")
    )


def apply_backfill(payments: DataFrame, plan: DataFrame) -> DataFrame:
    """Backfill ``order_id`` from ``plan``. Only payments with a null ``order_id`` are shuffled."""
    updates = plan.filter("outcome = 'filled'").selectExpr(
        "txn_id", "derived_order AS order_id"
    )
    backfilled = (
        payments.filter("order_id IS NULL")
        .drop("order_id")
        .join(updates, "txn_id", "left")
    )
    return payments.filter("order_id IS NOT NULL").unionByName(backfilled)


def find_rule_conflicts(payments: DataFrame) -> DataFrame:
    """Find payments whose client id parses to different orders in the loader and load checks."""
    client_id = F.col("client_id")
    return payments.select(
        "txn_id",
        "client_id",
        order_number(client_id).alias("load_order"),
        parse_order_number(order_entry(client_id)).alias("check_order"),
    ).filter("load_order IS DISTINCT FROM check_order")

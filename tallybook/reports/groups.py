"""Group transitively linked bills, orders and payers using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import payer
from tallybook.functions.logic import zero_if_null
from tallybook.operators.components import connected_components
from tallybook.operators.joins import lookup_join
from tallybook.sources.scratch import checkpoint


def group_connected_bills(bills: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Group bills linked by split or merged orders so they can be settled together."""
    all_bills = bills.selectExpr("bill_no AS member")
    web_order_links = web_orders.selectExpr("bill_no AS member", "order_id AS link")
    bill_order_links = bills.selectExpr("bill_no AS member", "order_id AS link")
    links = bill_order_links.union(
        web_order_links.join(all_bills, "member", "left_semi")
    ).filter("link <> 0")

    anchors = checkpoint(_get_link_anchors(links))
    order_counts = anchors.groupBy(F.col("anchor").alias("member")).agg(
        F.count("*").alias("orders")
    )
    members = _with_components(
        all_bills.join(order_counts, "member", "left"), links, anchors
    )
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_id"),
        F.count("*").alias("group_bills"),
        zero_if_null(F.sum("orders")).alias("group_orders"),
    )
    return lookup_join(members, groups, "component").selectExpr(
        "member AS bill_no", "group_id", "group_bills", "group_orders"
    )


def group_connected_payers(payments: DataFrame) -> DataFrame:
    """Group payers linked by shared wallets, directly or transitively."""
    wallet_usage = checkpoint(
        payments.groupBy(
            payer(F.col("client_id")).alias("member"), F.col("wallet").alias("link")
        ).agg(F.count("*").alias("payments"))
    ).filter("member IS NOT NULL")
    links = wallet_usage.filter("link <> ''")
    payers = wallet_usage.groupBy("member").agg(F.sum("payments").alias("payments"))

    members = _with_components(payers, links, _get_link_anchors(links))
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_payer"),
        F.count("*").alias("group_size"),
        F.sum("payments").alias("group_payments"),
    )
    return lookup_join(members, groups, "component").selectExpr(
        "member AS payer", "group_payer", "group_size", "group_payments"
    )


def _get_link_anchors(links: DataFrame) -> DataFrame:
    """Return each link's minimum member (``anchor``) and whether it has others (``shared``)."""
    return links.groupBy("link").agg(
        F.min("member").alias("anchor"), F.expr("min(member) < max(member) AS shared")
    )


def _with_components(
    members: DataFrame, links: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Add ``component``, using edges from each member to its link's anchor instead of all pairs."""
    edges = lookup_join(links, anchors.filter("shared"), "link", how="inner").select(
        "member", "anchor"
    )
    labels = connected_components(edges).withColumnRenamed("node", "member")
    labelled = members.join(labels, "member", "left")
    return checkpoint(
        labelled.withColumn("component", F.coalesce("component", "member"))
    )

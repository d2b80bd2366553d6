"""Checks of fiscal receipts against bills and notices that complement the name report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import any_null, first_matching_case, zero_if_null
from tallybook.operators.joins import lookup_join, union_all
from tallybook.operators.sales import POOL_KEY, Sales, with_article_code
from tallybook.schemas import MONEY_TOTAL, QUANTITY_TOTAL


def check_totals(notices: DataFrame, notice_items: DataFrame) -> DataFrame:
    """Compare each notice's amount with the sum of its transaction's receipt lines."""
    total = F.expr(
        "if(count(qty * price) = count(*), round(sum(qty * price), 2), NULL)"
    )
    receipt_totals = notice_items.groupBy("txn_id").agg(
        F.count("*").alias("item_count"), total.cast(MONEY_TOTAL).alias("items_total")
    )
    verdict = first_matching_case(
        "items_lower",
        no_items=F.isnull("item_count"),
        unknown=any_null(["amount", "items_total"]),
        equal=F.expr("items_total = amount"),
        items_higher=F.expr("items_total > amount"),
    )
    return lookup_join(notices, receipt_totals, "txn_id").select(
        "notice_id",
        "amount",
        zero_if_null("item_count").alias("item_count"),
        "items_total",
        verdict.alias("verdict"),
    )


def find_quantity_differences(sales: Sales) -> DataFrame:
    """Return the articles of notified orders whose bill and receipt quantities differ."""
    bill_quantities = sales.lines_by_order().select(
        "order_id", "code", zero_if_null("qty").alias("billed_qty")
    )
    receipt_quantities = (
        sales.receipt_lines()
        .groupBy(*POOL_KEY, "code")
        .agg(zero_if_null(F.sum("qty")).alias("receipt_qty"))
        .join(sales.order_pools(), POOL_KEY)
    )
    qty_columns = ["billed_qty", "receipt_qty"]
    difference = first_matching_case(
        "quantity",
        not_billed=F.isnull("billed_qty"),
        not_receipted=F.isnull("receipt_qty"),
    )
    return (
        union_all([bill_quantities, receipt_quantities])
        .filter("code IS NOT NULL")
        .groupBy("order_id", "code")
        .agg(
            *(
                F.sum(column).cast(QUANTITY_TOTAL).alias(column)
                for column in qty_columns
            )
        )
        .filter("billed_qty IS DISTINCT FROM receipt_qty")
        .withColumn("difference", difference)
    )


def summarize_name_variants(
    notice_items: DataFrame, bill_items: DataFrame
) -> DataFrame:
    """Return each article's most frequent fiscal name and how many bill lines differ from it."""
    lines = union_all(
        [
            notice_items.selectExpr("item_name", "true AS receipted"),
            bill_items.selectExpr("item_name", "true AS billed"),
        ]
    )
    variant_counts = (
        lines.filter(F.col("item_name").rlike("^[0-9]"))
        .groupBy(F.trim("item_name").alias("item_name"))
        .agg(F.count("receipted").alias("receipted"), F.count("billed").alias("billed"))
    )
    return (
        with_article_code(variant_counts)
        .groupBy("code")
        .agg(
            F.sum("receipted").alias("receipt_lines"),
            F.expr("count_if(receipted > 0) AS receipt_names"),
            F.expr("min(struct(-receipted, item_name, billed)) AS usual"),
            F.sum("billed").alias("bill_lines"),
        )
        .filter("receipt_lines > 0")
        .selectExpr(
            "code",
            "receipt_lines",
            "receipt_names",
            "usual.item_name AS usual_name",
            "bill_lines",
            "bill_lines - usual.billed AS bill_lines_differing",
        )
    )

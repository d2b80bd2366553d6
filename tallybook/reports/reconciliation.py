"""Reconciliation reports on discrepancies between notices, registries and bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import (
    first_matching_case,
    is_true,
    sum_money,
    zero_if_null,
    seconds_between,
)
from tallybook.operators.admission import Batch, validate_files
from tallybook.operators.joins import lookup_join
from tallybook.operators.linking import is_awaiting_payment, get_first_payment_per_order


def reconcile_notices_with_register(
    notices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare each transaction's first notice with its registry row."""
    first_notices = (
        notices.filter("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            F.count("*").alias("notice_count"),
            F.min("notice_id").alias("notice_id"),
            F.min_by("amount", "notice_id").alias("notice_amount"),
            F.min_by("order_id", "notice_id").alias("notice_order"),
            F.min_by("payment_ts", "notice_id").alias("notice_ts"),
        )
    )
    registered_payments = payments.selectExpr(
        "txn_id",
        "amount AS register_amount",
        "order_id",
        "payment_ts",
        "true AS registered",
    )
    verdict = first_matching_case(
        "match",
        notice_only=F.isnull("registered"),
        register_only=F.isnull("notice_count"),
        amount_differs=F.expr("notice_amount IS DISTINCT FROM register_amount"),
        order_differs=F.expr("notice_order IS DISTINCT FROM order_id"),
        time_differs=F.expr("notice_ts IS DISTINCT FROM payment_ts"),
    )
    return first_notices.join(registered_payments, "txn_id", "full").select(
        "txn_id",
        zero_if_null("notice_count").alias("notice_count"),
        "notice_id",
        "notice_amount",
        "register_amount",
        verdict.alias("verdict"),
    )


def find_unlinked_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Return payments that are neither linked to a bill nor eligible for linking, with a reason."""
    order_flags = bills.groupBy("order_id").agg(
        F.bool_or(F.isnotnull("inet_amount") | is_awaiting_payment()).alias(
            "has_place"
        ),
        F.bool_or(is_true(F.col("is_internet"))).alias("any_internet"),
        F.expr("bool_or(is_internet AND is_paid) AS any_paid"),
    )
    reason = first_matching_case(
        "unknown_state",
        no_order=F.isnull("order_id"),
        no_bill=F.isnull("any_internet"),
        not_internet=~F.col("any_internet"),
        already_paid=F.col("any_paid"),
    )
    return (
        lookup_join(payments, order_flags, "order_id")
        .filter("has_place IS NOT TRUE")
        .select(
            "txn_id", "order_id", "net_amount", "registry_date", reason.alias("reason")
        )
    )


def find_credit_mismatches(
    bills: DataFrame, payments: DataFrame, payment_system: int
) -> DataFrame:
    """Return orders whose total bill credits differ from the provider's net payment."""
    order_credits = (
        bills.filter(F.col("ps_id") == payment_system)
        .filter("inet_amount IS NOT NULL AND order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("credited_bills"),
            F.sum("inet_amount").alias("credited"),
            F.min("inet_amount").alias("lowest"),
            F.max("inet_amount").alias("highest"),
        )
    )
    finding = first_matching_case(
        "amount_differs",
        no_payment=F.isnull("txn_id"),
        no_net_amount=F.isnull("net_amount"),
        credited_repeatedly=F.expr("lowest = net_amount AND highest = net_amount"),
    )
    return (
        order_credits.join(get_first_payment_per_order(payments), "order_id", "left")
        .filter("credited IS DISTINCT FROM net_amount")
        .withColumn("finding", finding)
        .select(
            "order_id", "credited_bills", "credited", "txn_id", "net_amount", "finding"
        )
    )


def match_refunds(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each refund to its original payment and report the first failed check, if any."""
    original_payments = payments.selectExpr(
        "txn_id",
        "order_id",
        "payment_ts",
        "amount AS paid_amount",
        "currency AS paid_currency",
        "true AS paid",
    )
    order_ref = F.col("order_ref")
    ref_order_id = F.when(
        order_ref.rlike(r"^ *[0-9]{1,18} *\z"), order_ref.try_cast("bigint")
    )
    verdict = first_matching_case(
        "ok",
        no_payment=F.isnull("paid"),
        currency_differs=F.expr("currency <> paid_currency"),
        above_payment=F.expr("amount > paid_amount"),
        before_payment=F.expr("refund_ts < payment_ts"),
        other_order=ref_order_id != F.col("order_id"),
    )
    return refunds.join(original_payments, "txn_id", "left").select(
        "txn_id",
        "order_id",
        F.col("amount").alias("refund_amount"),
        "paid_amount",
        F.datediff("refund_ts", "payment_ts").alias("days_to_refund"),
        verdict.alias("verdict"),
    )


def find_double_paid_orders(notices: DataFrame) -> DataFrame:
    """Return orders paid more than once, with the extra amount and time to the second payment."""
    payments = (
        notices.filter("order_id IS NOT NULL AND txn_id IS NOT NULL")
        .groupBy("order_id", "txn_id")
        .agg(
            F.min_by("payment_ts", "notice_id").alias("payment_ts"),
            F.min_by("amount", "notice_id").alias("amount"),
        )
    )
    sort_key = F.struct(F.isnull("payment_ts").alias("untimed"), "payment_ts", "txn_id")
    double_paid_orders = (
        payments.groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.min(sort_key).alias("first"))
        .filter("payments > 1")
        .withColumn("first_txn_id", F.col("first.txn_id"))
    )
    seconds_since_first = seconds_between(
        F.col("first.payment_ts"), F.col("payment_ts")
    )
    return (
        lookup_join(payments, double_paid_orders, "order_id", how="inner")
        .filter("txn_id <> first_txn_id")
        .groupBy("order_id", "payments", "first_txn_id")
        .agg(
            sum_money("amount").alias("extra_amount"),
            F.min(seconds_since_first).alias("seconds_to_second"),
        )
    )


def find_stranded_payments(registry_rows: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the first occurrence of each valid payment found only in rejected registries.

    These payments need a corrected registry, so the report shows what to request from the provider.
    ``order_taken`` means the order now has another payment, so no correction could load this one.

    Args:
        registry_rows: parsed registry rows.
        payments: the payment register before these files are loaded.
    """
    batch = Batch.into("payment_register", registry_rows, payments).prepared()
    rejection_reasons = validate_files([batch]).select("file_name", "reason")
    valid_rows = lookup_join(
        batch.rows.filter("fault IS NULL"), rejection_reasons, "file_name"
    )
    first = F.min(
        F.struct("file_name", "line_no", "order_id", "amount", "currency", "reason")
    )
    accepted_orders = valid_rows.filter("reason IS NULL").select("order_id")
    paid_orders = (
        batch.stored.select("order_id")
        .union(accepted_orders)
        .groupBy("order_id")
        .count()
    )
    stranded = (
        valid_rows.groupBy("txn_id")
        .agg(
            first.alias("first"),
            F.count("*").alias("copies"),
            F.count("reason").alias("refused"),
        )
        .filter("refused = copies")
        .join(batch.stored, "txn_id", "left_anti")
        .select("txn_id", "first.*", "copies")
    )
    is_order_paid = F.isnotnull("count").alias("order_taken")
    return lookup_join(stranded, paid_orders, "order_id").select(
        *stranded.columns, is_order_paid
    )

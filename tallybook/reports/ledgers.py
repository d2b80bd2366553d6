"""Balances and statements: per order, per registry day and per payer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.identifiers import payer
from tallybook.functions.logic import sum_money
from tallybook.operators.joins import union_all
from tallybook.operators.scans import with_running_totals
from tallybook.provider import HOME_CURRENCY
from tallybook.schemas import MONEY_TOTAL


def filter_home_currency(df: DataFrame) -> DataFrame:
    """Keep payments or refunds in the home currency, so they can be summed with bill amounts."""
    return df.filter(F.col("currency") == HOME_CURRENCY)


def order_balances(
    bills: DataFrame, bill_items: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return the billed, paid and refunded totals and the outstanding balance per web order."""
    is_web_order = F.col("order_id") != 0
    bill_totals = bill_items.groupBy("bill_no").agg(
        F.expr("sum(qty * price) AS billed")
    )
    order_bills = bills.filter(is_web_order).join(bill_totals, "bill_no", "left")
    is_home_currency = F.col("currency") == HOME_CURRENCY
    order_payments = _with_refunds(payments.filter(is_web_order), refunds).select(
        "order_id",
        F.when(is_home_currency, F.col("amount")).alias("paid"),
        F.when(is_home_currency, F.col("refund_amount")).alias("refunded"),
    )
    return (
        union_all([order_bills.select("order_id", "billed"), order_payments])
        .groupBy("order_id")
        .agg(*(sum_money(name).alias(name) for name in ("billed", "paid", "refunded")))
        .withColumn("balance", F.expr("billed - paid + refunded").cast(MONEY_TOTAL))
    )


def daily_settlement(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the provider payout due per registry day and currency, with a running total."""
    group_keys = ["registry_date", "currency"]
    entries = union_all(
        [
            payments.selectExpr(
                *group_keys, "true AS is_payment", "amount", "net_amount"
            ),
            refunds.selectExpr(
                *group_keys, "true AS is_refund", "amount AS refund_amount"
            ),
        ]
    )
    daily_totals = entries.groupBy(group_keys).agg(
        F.count("is_payment").alias("payments"),
        sum_money("amount").alias("gross"),
        sum_money("net_amount").alias("net"),
        sum_money(F.expr("amount - net_amount")).alias("fees"),
        F.count("is_refund").alias("refunds"),
        sum_money("refund_amount").alias("refunded"),
    )
    # Window partitions stay small: after aggregation, each currency has at most one row per day.
    currency_window = Window.partitionBy("currency").orderBy(
        F.asc_nulls_last("registry_date")
    )
    running_payout = F.when(
        F.isnotnull("registry_date"), F.sum("payout").over(currency_window)
    )
    return daily_totals.withColumn(
        "payout", F.expr("net - refunded").cast(MONEY_TOTAL)
    ).withColumn("running_payout", running_payout.cast(MONEY_TOTAL))


def registry_calendar(payments: DataFrame) -> DataFrame:
    """Return late payment stats or the gap length for each day from the first to last registry."""
    delay = F.datediff("registry_date", "payment_ts")
    days_late = F.when(delay > 0, delay)
    daily_stats = (
        payments.filter("registry_date IS NOT NULL")
        .groupBy("registry_date")
        .agg(
            F.count("*").alias("payments"),
            F.count(days_late).alias("late_payments"),
            F.max(days_late).alias("max_delay_days"),
        )
    )
    # The unpartitioned window has only one row per day. Explode each row to fill the gap after it.
    next_registry_date = F.lead("registry_date").over(Window.orderBy("registry_date"))
    return (
        daily_stats.withColumn(
            "gap",
            F.coalesce(F.datediff(next_registry_date, "registry_date") - 1, F.lit(0)),
        )
        .withColumn("ahead", F.expr("explode(sequence(0, gap))"))
        .selectExpr(
            "date_add(registry_date, ahead) AS registry_date",
            "if(ahead = 0, payments, 0) AS payments",
            "if(ahead = 0, late_payments, 0) AS late_payments",
            "if(ahead = 0, max_delay_days, NULL) AS max_delay_days",
            "if(ahead = 0, 0, gap) AS gap_days",
        )
    )


def payer_statements(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return each payer's payments and refunds, numbered chronologically, with a running total."""
    payer_payments = filter_home_currency(payments).withColumn(
        "payer", payer(F.col("client_id"))
    )
    entries = (
        _with_refunds(payer_payments.filter("payer IS NOT NULL"), refunds)
        .selectExpr(
            "txn_id",
            "payer",
            "is_refunded",
            "stack(2, 'payment', payment_ts, amount, 'refund', refund_ts, -refund_amount)"
            " AS (kind, event_ts, amount)",
        )
        .filter("kind = 'payment' OR is_refunded")
        .select("txn_id", "kind", "payer", "event_ts", "amount")
    )
    statements = with_running_totals(
        entries,
        keys=["payer"],
        order=[F.asc_nulls_last("event_ts"), "txn_id", "kind"],
        totals={"entry_no": F.lit(1), "running_total": F.col("amount")},
    )
    return statements.withColumn(
        "running_total", F.col("running_total").cast(MONEY_TOTAL)
    )


def _with_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    home_currency_refunds = filter_home_currency(refunds).selectExpr(
        "txn_id", "amount AS refund_amount", "refund_ts", "true AS is_refunded"
    )
    return payments.join(home_currency_refunds, "txn_id", "left")

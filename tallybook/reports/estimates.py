"""One-pass estimates from mergeable sketches, whose size doesn't grow with the tables."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import payer
from tallybook.operators.sales import with_article_code
from tallybook.reports.ledgers import filter_home_currency
from tallybook.schemas import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile is off by at most one part in this many of the group's rows.
_RANK_ACCURACY = 2000
# Below this, every amount of money survives the quantile sketch's use of doubles.
_EXACT_DOUBLE_LIMIT = 10**13
# A sketch that tracks this many codes miscounts by less than 0.03% of all lines.
_MAX_TRACKED_CODES = 10_000
# Codes are hashed over this many sketches, so that no one task merges those of all partitions.
_SKETCH_SHARDS = 64


def estimate_distinct_payers(payments: DataFrame) -> DataFrame:
    """Payments and estimated distinct payers per month, and for ``all`` months together."""
    month = F.coalesce(
        F.date_format(F.to_date("payment_ts"), "yyyy-MM"), F.lit("unknown")
    )
    months = (
        payments.select(month.alias("month"), payer(F.col("client_id")).alias("payer"))
        .groupBy("month")
        .agg(
            F.count("payer").alias("payments"),
            F.hll_sketch_agg("payer", _REGISTER_BITS).alias("sketch"),
        )
        .filter("payments > 0")
    )
    return (
        months.withColumn("period", F.expr("explode(array(month, 'all'))"))
        .groupBy("period")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("payers"),
        )
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimated ``QUANTILES`` of the amounts per payment method; each is an amount that occurs."""
    amounts = (
        filter_home_currency(payments)
        .filter("amount IS NOT NULL")
        .selectExpr("coalesce(trim(payment_type), 'unknown') AS payment_type", "amount")
    )
    amount = F.col("amount")
    sketch = F.percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), _RANK_ACCURACY
    )
    estimates = amounts.groupBy("payment_type").agg(
        F.count("*").alias("payments"), sketch.alias("estimates")
    )
    # Parquet statistics skip this second read unless the table has such amounts.
    inexact = amounts.filter(
        (amount >= _EXACT_DOUBLE_LIMIT) | (amount <= -_EXACT_DOUBLE_LIMIT)
    )

    def as_amount(position: int) -> Column:
        estimate = F.col("estimates")[position]
        original = F.min(F.when(amount.cast("double") == estimate, amount))
        return F.coalesce(original, F.first(estimate).try_cast(MONEY))

    return (
        estimates.join(inexact, "payment_type", "left")
        .groupBy("payment_type", "payments")
        .agg(
            *(
                as_amount(position).alias(name)
                for position, name in enumerate(QUANTILES)
            )
        )
    )


def estimate_frequent_articles(
    notice_items: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """The article codes on at least ``min_share`` of the coded receipt lines.

    The cut lies a tenth below that share, so that no miscount can hide a frequent article.
    """
    cut = 0.9 * min_share
    # Fewer codes than this can reach the cut, which also bounds the list gathered below.
    most = ceil(1 / cut)
    shards = (
        with_article_code(notice_items)
        .filter("code IS NOT NULL")
        .groupBy(F.pmod(F.hash("code"), F.lit(_SKETCH_SHARDS)))
        .agg(
            F.count("*").alias("lines"),
            F.expr(
                f"approx_top_k(code, {most}, {max(most, _MAX_TRACKED_CODES)}) AS top"
            ),
        )
    )
    return (
        shards.selectExpr(
            "sum(lines) AS coded_lines", "flatten(collect_list(top)) AS top"
        )
        .selectExpr("inline(top) AS (code, receipt_lines)", "coded_lines")
        .filter(F.col("receipt_lines") >= cut * F.col("coded_lines"))
    )

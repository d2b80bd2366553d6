"""Simple statistical models of the payment register, fitted using only aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.logic import is_true, zero_if_null
from tallybook.operators.joins import lookup_join
from tallybook.reports.ledgers import filter_home_currency
from tallybook.schemas import MONEY_TOTAL
from tallybook.sources.scratch import checkpoint

DAYS_PER_WEEK = 7


def _filter_priced_payments(payments: DataFrame) -> DataFrame:
    return (
        filter_home_currency(payments)
        .filter("amount IS NOT NULL AND payment_type IS NOT NULL")
        .withColumn("payment_type", F.trim("payment_type"))
    )


def fit_tariffs(payments: DataFrame) -> DataFrame:
    """Fit the provider's fixed fee and fee rate per payment method by least squares."""
    fee = F.expr("amount - net_amount")
    amount = F.col("amount")
    has_distinct_amounts = F.min(amount) < F.max(amount)
    return (
        _filter_priced_payments(payments)
        .filter("net_amount IS NOT NULL")
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("payments"),
            F.when(has_distinct_amounts, F.regr_intercept(fee, amount)).alias(
                "fixed_fee"
            ),
            F.when(has_distinct_amounts, F.regr_slope(fee, amount)).alias("fee_rate"),
        )
    )


def find_overcharged_fees(payments: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Find payments charged above their method's fitted tariff, for claims against the provider.

    The excess must exceed both the relative ``tolerance`` and an absolute threshold of 1.
    """
    tariff_fee = F.expr("fixed_fee + fee_rate * amount").try_cast(MONEY_TOTAL)
    return (
        lookup_join(
            _filter_priced_payments(payments),
            fit_tariffs(payments),
            "payment_type",
            how="inner",
        )
        .select(
            "txn_id",
            "payment_type",
            "amount",
            F.expr("amount - net_amount").cast(MONEY_TOTAL).alias("fee"),
            tariff_fee.alias("tariff_fee"),
        )
        .withColumn("excess", F.expr("fee - tariff_fee").cast(MONEY_TOTAL))
        .filter(F.col("excess") > F.greatest(tolerance * F.abs("tariff_fee"), F.lit(1)))
    )


def forecast_revenue(payments: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast daily revenue per payment method for ``horizon_days`` after the register ends.

    The model is a linear trend with day-of-week effects, fitted by least squares over the full
    history, including days without payments. It has a closed-form solution: the slope uses day
    indices centred per weekday, and each weekday's level is its mean. The centres depend only on
    the history length, so missing days need no zero-filling. Returns no forecast if there is less
    than two weeks of history.
    """
    daily_revenue = checkpoint(
        _filter_priced_payments(payments)
        .filter("payment_ts IS NOT NULL")
        .groupBy("payment_type", F.to_date("payment_ts").alias("day"))
        .agg(F.sum("amount").cast("double").alias("takings"))
    )
    history = daily_revenue.withColumns(
        {
            "first_day": daily_revenue.select(F.min("day")).scalar(),
            "days": daily_revenue.selectExpr(
                "datediff(max(day), min(day)) + 1"
            ).scalar(),
        }
    ).withColumn("t", F.datediff("day", "first_day"))

    t = F.col("t")
    history_days = F.col("days")
    revenue = F.col("takings")
    weekday = t % DAYS_PER_WEEK

    def count_occurrences(weekday_index: Column | int) -> Column:
        return F.ceil((history_days - weekday_index) / DAYS_PER_WEEK)

    centred_t = t - weekday - DAYS_PER_WEEK * (count_occurrences(weekday) - 1) / 2
    # For n points spaced a week apart, the sum of squared deviations is 49 (n^3 - n) / 12.
    sum_of_squares = sum(
        DAYS_PER_WEEK**2 * (n**3 - n) / 12
        for n in map(count_occurrences, range(DAYS_PER_WEEK))
    )
    weekday_totals = F.array(
        *(F.sum(F.when(weekday == i, revenue)) for i in range(DAYS_PER_WEEK))
    )
    model_params = (
        history.filter(history_days >= 2 * DAYS_PER_WEEK)
        .groupBy("payment_type", "first_day", "days")
        .agg(
            (F.sum(centred_t * revenue) / sum_of_squares).alias("slope"),
            weekday_totals.alias("totals"),
        )
    )

    weekday_mean = zero_if_null(F.get("totals", weekday)) / count_occurrences(weekday)
    return model_params.withColumn(
        "t", F.explode(F.sequence(history_days, history_days + horizon_days - 1))
    ).select(
        "payment_type",
        F.date_add("first_day", t).alias("forecast_date"),
        (weekday_mean + F.col("slope") * centred_t).alias("forecast"),
    )


def estimate_refund_risks(
    payments: DataFrame,
    refunds: DataFrame,
    maturity_days: int = 30,
    prior_weight: int = 50,
) -> DataFrame:
    """Estimate the refund probability of each timestamped payment from its method and amount.

    Training uses only payments at least ``maturity_days`` older than the latest one, since newer
    ones may still be refunded. Amounts are bucketed on a log2 scale. A bucket's risk is its refund
    rate, smoothed towards the method's rate with a pseudo-count of ``prior_weight``. Methods
    without mature payments fall back to the overall rate.
    """
    timestamped_payments = payments.filter("payment_ts IS NOT NULL")
    cutoff = timestamped_payments.selectExpr(
        f"max(payment_ts) - INTERVAL {maturity_days:d} DAYS"
    ).scalar()
    labelled_payments = timestamped_payments.join(
        refunds.selectExpr("txn_id", "true AS refunded"), "txn_id", "left"
    ).select(
        "txn_id",
        is_true(F.col("refunded")).alias("refunded"),
        (F.col("payment_ts") <= cutoff).alias("in_training"),
        F.expr("struct(payment_type, floor(log2(amount)) AS band) AS cell"),
    )
    bucket_counts = labelled_payments.groupBy("cell").agg(
        F.expr("count_if(in_training) AS seen"),
        F.expr("count_if(in_training AND refunded) AS hits"),
    )
    method_window = Window.partitionBy("cell.payment_type")
    overall_rate = bucket_counts.select(
        F.try_divide(F.sum("hits"), F.sum("seen"))
    ).scalar()
    method_rate = F.try_divide(
        F.sum("hits").over(method_window), F.sum("seen").over(method_window)
    )
    risks = (
        bucket_counts.withColumn("share", method_rate)
        .withColumn("prior", F.coalesce("share", overall_rate))
        .selectExpr(
            "cell", f"(hits + {prior_weight} * prior) / (seen + {prior_weight}) AS risk"
        )
    )
    return lookup_join(labelled_payments, risks, "cell").drop("cell")

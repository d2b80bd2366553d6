"""Reconciliations, balances, groups, estimates and models over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.provider import DEFAULT_PROVIDER
from tallybook.queries.snapshot import table, read_tables
from tallybook.reports import estimates, groups, ledgers, models, reconciliation

_REGISTER_TABLES = ("payment_register", "refund_register")


def notice_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notices with the payment register by transaction."""
    notices, payments = read_tables(spark, data_dir, "notices", "payment_register")
    return reconciliation.reconcile_notices_with_register(notices, payments)


def unlinked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that cannot be linked to a bill, with the reason."""
    return reconciliation.find_unlinked_payments(
        *read_tables(spark, data_dir, "payment_register", "bills")
    )


def bill_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders where the amount credited to bills differs from the amount paid."""
    bills, payments = read_tables(spark, data_dir, "bills", "payment_register")
    return reconciliation.find_credit_mismatches(
        bills, payments, DEFAULT_PROVIDER.payment_system
    )


def refund_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its payment and assign a verdict."""
    payments, refunds = read_tables(spark, data_dir, *_REGISTER_TABLES)
    return reconciliation.match_refunds(refunds, payments)


def double_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by more than one transaction."""
    return reconciliation.find_double_paid_orders(table(spark, data_dir, "notices"))


def order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed, paid, refunded and outstanding amounts per web order."""
    return ledgers.order_balances(
        *read_tables(spark, data_dir, "bills", "bill_items", *_REGISTER_TABLES)
    )


def daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount the provider owes per registry date and currency."""
    return ledgers.daily_settlement(*read_tables(spark, data_dir, *_REGISTER_TABLES))


def registry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days without a registry and registries with late payments."""
    return ledgers.registry_calendar(table(spark, data_dir, "payment_register"))


def payer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payer's payments and refunds with a running total."""
    return ledgers.payer_statements(*read_tables(spark, data_dir, *_REGISTER_TABLES))


def reconciliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bill to the connected component of bills and orders it must be settled with."""
    return groups.group_connected_bills(
        *read_tables(spark, data_dir, "bills", "web_orders")
    )


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payer to a connected component based on shared wallets."""
    return groups.group_connected_payers(table(spark, data_dir, "payment_register"))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers per month and overall."""
    return estimates.estimate_distinct_payers(
        table(spark, data_dir, "payment_register")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amounts per payment method."""
    return estimates.estimate_amount_quantiles(
        table(spark, data_dir, "payment_register")
    )


def approx_frequent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that appear on at least 0.5% of receipt lines, with estimated counts."""
    return estimates.estimate_frequent_articles(table(spark, data_dir, "notice_items"))


def fee_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the provider's fixed fee and rate per payment method to the fees it charged."""
    return models.fit_tariffs(table(spark, data_dir, "payment_register"))


def fee_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose fee is well above the provider's tariff."""
    return models.find_overcharged_fees(table(spark, data_dir, "payment_register"))


def refund_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each payment's refund probability with a model trained on the older payments."""
    return models.estimate_refund_risks(
        *read_tables(spark, data_dir, *_REGISTER_TABLES)
    )


def takings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per payment method for the next two weeks."""
    return models.forecast_revenue(table(spark, data_dir, "payment_register"))

"""Queries that reconcile bill lines with fiscal receipt lines."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import fiscal
from tallybook.plans import bills
from tallybook.provider import DEFAULT_PROVIDER
from tallybook.queries.snapshot import create_scratch_books, sales, read_tables
from tallybook.reports import learned_matcher, line_pairing, nearest_names, receipts


def fiscal_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bill lines whose name differs from the name on the receipt, sorted by order."""
    fiscal.register_mismatch_function(sales(spark, data_dir))
    return spark.sql("SELECT * FROM fiscal_name_mismatch()")


def fiscal_name_mismatch_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name mismatches, restricted to equal prices and bills paid through the provider."""
    report = fiscal.name_mismatches(
        sales(spark, data_dir),
        same_price=True,
        payment_system=DEFAULT_PROVIDER.payment_system,
    )
    return report.drop("pos_code")


def fiscal_name_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of mismatched names and whether the difference is visible to a reader."""
    return fiscal.fingerprint_name_mismatches(sales(spark, data_dir))


def fiscal_name_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fiscal names to bill lines and return all lines."""
    return bills.sync_names(create_scratch_books(spark, data_dir))


def fiscal_name_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that the fiscal name sync would make."""
    return bills.plan_renames(create_scratch_books(spark, data_dir))


def fiscal_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match differently named bill lines and receipt lines one-to-one."""
    return line_pairing.pair_lines(sales(spark, data_dir))


def receipt_bill_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose quantity differs between the bill and the receipt."""
    return receipts.find_quantity_differences(sales(spark, data_dir))


def receipt_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each notice's amount against its receipt total."""
    return receipts.check_totals(
        *read_tables(spark, data_dir, "notices", "notice_items")
    )


def doubled_receipt_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove unpaid duplicate receipt lines and return each receipt's verdict."""
    return bills.repair_receipts(create_scratch_books(spark, data_dir))


def article_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's most common fiscal name and how often bills use a different one."""
    return receipts.summarize_name_variants(
        *read_tables(spark, data_dir, "notice_items", "bill_items")
    )


def uncoded_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest receipt name by edit distance for each bill line with no article code."""
    return nearest_names.find_nearest_receipt_names(sales(spark, data_dir))


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the receipt line for each uncoded bill line with a model trained on coded lines."""
    return learned_matcher.match_uncoded_lines(sales(spark, data_dir))

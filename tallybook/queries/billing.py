"""Billing queries: order numbers, load checks, payment linking and bill status promotion."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import documents, legacy, load_checks, order_numbers, promotion
from tallybook.plans import bills
from tallybook.queries.snapshot import create_scratch_books, table, read_tables


def bill_payment_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every registered payment to its bills and return all bills."""
    return bills.link_payments(create_scratch_books(spark, data_dir))


def bill_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes payment linking would make to each bill, with old and new values."""
    return bills.plan_links(create_scratch_books(spark, data_dir))


def bill_status_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each notice's bill as paid and return all bills."""
    return bills.promote_notified(create_scratch_books(spark, data_dir))


def order_status_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue web shop status messages for the stored notices and return the outbox."""
    return bills.announce_notices(create_scratch_books(spark, data_dir))


def order_bill_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the bill for each notice's order, with the reason if there is no match."""
    resolved = promotion.resolve_orders(
        *read_tables(spark, data_dir, "notices", "web_orders")
    )
    return promotion.look_up_bills(resolved, table(spark, data_dir, "bills"))


def first_bill_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lowest-numbered bill and whether the web shop references it."""
    return promotion.get_first_bill_per_order(
        *read_tables(spark, data_dir, "bills", "web_orders")
    )


def promotion_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills on which the three versions of the promotion rule disagree."""
    return promotion.compare_rules(
        *read_tables(spark, data_dir, "notices", "bills", "web_orders")
    )


def order_number_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing order IDs on historical payments and return the outcome for each."""
    return bills.backfill_orders(create_scratch_books(spark, data_dir))


def order_number_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments for which the loader and the load checks parse different order IDs."""
    return order_numbers.find_rule_conflicts(table(spark, data_dir, "payment_register"))


def load_order_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order IDs in each staged payment file as a single string."""
    entries = load_checks.order_entries(table(spark, data_dir, "staged_lines"))
    return load_checks.format_order_lists(entries)


def legacy_order_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order IDs in each legacy registry as a single string."""
    lines = documents.split_lines(
        legacy.read_files(table(spark, data_dir, "legacy_files"))
    )
    return load_checks.format_order_lists(legacy.extract_order_entries(lines))


def load_check_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the bills for the orders in each staged payment file."""
    orders = _get_staged_order_sets(spark, data_dir)
    return load_checks.get_bills_for_orders(orders, table(spark, data_dir, "bills"))


def load_check_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payments for the orders in each staged payment file."""
    orders = _get_staged_order_sets(spark, data_dir)
    return load_checks.get_payments_for_orders(
        orders, table(spark, data_dir, "payment_register")
    )


def load_check_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored payments to bills for the orders in each staged payment file."""
    payments = load_check_register(spark, data_dir)
    pairs = load_checks.join_payments_to_bills(
        payments, table(spark, data_dir, "bills")
    )
    state_columns = ["is_internet", "is_paid", "inet_amount", "would_link"]
    return pairs.select("file_name", "bill_no", "txn_id", "order_id", *state_columns)


def _get_staged_order_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checks.get_distinct_orders(
        load_checks.order_entries(table(spark, data_dir, "staged_lines"))
    )

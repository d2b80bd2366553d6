"""Queries that replay the snapshot tables through the streaming jobs.

Each table is replayed in several batches, and the job is stopped and restarted between batches.
The result is read from the job's output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.plans.bills import read_bills_with_history
from tallybook.queries.snapshot import (
    create_scratch_archive,
    create_scratch_books,
    sales,
    table,
    table_path,
    read_tables,
)
from tallybook.schemas import DOCUMENTS
from tallybook.sources.books import Books
from tallybook.sources.scratch import new_scratch_path
from tallybook.streaming import bills, inbox, monitors
from tallybook.streaming.runner import replay


def stream_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox in arrival order and return all bills."""
    books = create_scratch_books(spark, data_dir)
    replay(
        partial(inbox.run_continuously, books, create_scratch_archive(spark)),
        _get_inbox_replay_source(spark, data_dir),
    )
    return read_bills_with_history(books)


def stream_payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox in arrival order and return the payments added from its registries."""
    books = create_scratch_books(spark, data_dir)
    replay(
        partial(inbox.load_payments, books), _get_inbox_replay_source(spark, data_dir)
    )
    return books.payment_register.changes()


def stream_inbox_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox and return the charset, line count and class of each routed document."""
    output_path = new_scratch_path(spark, "routed")
    replay(
        partial(inbox.route_documents, output_path),
        _get_inbox_replay_source(spark, data_dir),
    )
    line_count = F.regexp_count("text", F.lit("\n")).cast("bigint").alias("line_count")
    routed = spark.read.schema(DOCUMENTS).parquet(output_path)
    return routed.select("file_name", "charset", line_count, "doc_class")


def stream_bill_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payments and return the credited bills."""
    books = create_scratch_books(spark, data_dir)
    payments = table(spark, data_dir, "payment_register")
    replay(partial(bills.link_payments, books), (payments, "registry_date"))
    return bills.get_credited_bills(books)


def stream_late_bill_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bills and registries and return the final state of each bill that awaited payment."""
    seeds = {"payment_register": table_path(data_dir, "payment_register")}
    books = Books(spark, new_scratch_path(spark, "books"), seeds)
    bills_source = table(spark, data_dir, "bills"), "bill_no"
    replay(
        partial(bills.credit_arriving_bills, books),
        bills_source,
        _get_inbox_replay_source(spark, data_dir),
    )
    return bills.get_bill_states(books)


def stream_status_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the notices and return the bills they marked as paid."""
    books = create_scratch_books(spark, data_dir)
    notices = table(spark, data_dir, "notices")
    replay(partial(bills.promote_notified, books), (notices, "payment_ts"))
    return bills.get_promoted_bills(books)


def stream_hourly_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the notices and return the final hourly revenue."""
    books = create_scratch_books(spark, data_dir)
    notices = table(spark, data_dir, "notices")
    replay(partial(monitors.keep_hourly_takings, books), (notices, "payment_ts"))
    return books.hourly_takings.read()


def stream_notice_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices confirmed by a registry row, regardless of which arrived first."""
    notices, payments = read_tables(spark, data_dir, "notices", "payment_register")
    books = create_scratch_books(spark, data_dir)
    confirmation_job = partial(monitors.confirm_notices, books)
    replay(confirmation_job, (notices, "payment_ts"), (payments, "registry_date"))
    return books.confirmations.read()


def stream_fiscal_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the receipt lines and return the name mismatch alerts."""
    sales_data = sales(spark, data_dir)
    output_path = new_scratch_path(spark, "alerts")
    monitor = monitors.NameMismatchMonitor(sales_data)
    replay(partial(monitor.watch, output_path), (sales_data.notice_items, "item_id"))
    return spark.read.schema(monitor.alerts(sales_data.notice_items).schema).parquet(
        output_path
    )


def _get_inbox_replay_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    return table(spark, data_dir, "inbox_files"), "received_at"

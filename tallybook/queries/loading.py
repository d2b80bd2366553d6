"""Load jobs, each run against scratch tables seeded from the snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook import schemas
from tallybook.operators import registries
from tallybook.operators.joins import union_all
from tallybook.operators.routing import route_lines
from tallybook.plans import backlog, bills, daily, housekeeping
from tallybook.plans.archive import Archive
from tallybook.queries.snapshot import (
    create_scratch_archive,
    create_scratch_books,
    open_books,
    table,
    read_tables,
)
from tallybook.reports import reconciliation
from tallybook.sources.replay import dropped
from tallybook.sources.scratch import new_scratch_path, short_lived, temporary_folder


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the inbox and return all bills, flagging the linked and promoted ones."""
    books = create_scratch_books(spark, data_dir)
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        daily.run_daily(books, drop, create_scratch_archive(spark))
    return bills.read_bills_with_history(books)


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run log, with the outcome for each file in the inbox."""
    log = daily.validate_daily(
        create_scratch_books(spark, data_dir), table(spark, data_dir, "inbox_files")
    )
    count_columns = ["rows_found", "rows_loaded", "items_loaded"]
    return log.select("file_name", "doc_class", "outcome", *count_columns)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a daily run halfway, restart it, and count the records written.

    Counts, per ID, the rows added to each table and the bills that differ from the snapshot.
    """
    books_path = new_scratch_path(spark, "books")
    archive_path = new_scratch_path(spark, "archive")
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        for stage in (daily.Stage.PAYMENTS_AND_NOTICES_STORED, daily.Stage.FINISHED):
            daily.run_daily(
                open_books(spark, data_dir, books_path),
                drop,
                Archive(spark, archive_path),
                stage,
            )

    books = open_books(spark, data_dir, books_path)
    changed_bills = books.bills.read().exceptAll(table(spark, data_dir, "bills"))
    ids_by_table = {
        "payment_register": books.payment_register.changes().select("txn_id"),
        "refund_register": books.refund_register.changes().select("txn_id"),
        "notice_items": books.notice_items.changes().select("txn_id"),
        "notices": books.notices.changes().select("notice_id"),
        "outbox": books.outbox.changes().select("notice_id"),
        "bills": changed_bills.select("bill_no"),
    }
    records = union_all(
        ids.toDF("record_id").withColumn("target", F.lit(target))
        for target, ids in ids_by_table.items()
    )
    return records.groupBy("target", "record_id").agg(F.count("*").alias("records"))


def daily_housekeeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file inventory after a daily run and cleanup as of the latest ``received_at``."""
    books = create_scratch_books(spark, data_dir)
    archive = create_scratch_archive(spark)
    files = table(spark, data_dir, "inbox_files")
    with dropped(files) as drop:
        daily.run_daily(books, drop, archive)
    now = files.select(F.max("received_at")).first()[0] or datetime.max
    housekeeping.housekeep(books, archive, now)
    return housekeeping.get_file_inventory(books, archive)


def payment_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's payment registries and return the payment register."""
    books = create_scratch_books(spark, data_dir)
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        daily.load_payment_registries(books, drop)
    return books.payment_register.read()


def refund_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's refund registries and return the refund register."""
    books = create_scratch_books(spark, data_dir)
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        daily.load_refund_registries(books, drop)
    return books.refund_register.read()


def notice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's notice emails and return the notices table."""
    books = create_scratch_books(spark, data_dir)
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        daily.load_notices(books, drop)
    return books.notices.read()


def notice_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's notice emails and return the new receipt lines with source file and line."""
    books = create_scratch_books(spark, data_dir)
    with dropped(table(spark, data_dir, "inbox_files"), packed=True) as drop:
        daily.load_notices(books, drop)
    new_items = books.notice_items.changes().withColumnRenamed(
        "source_file", "file_name"
    )
    return new_items.select("file_name", "line_no", *schemas.NOTICE_ITEMS.names)


def legacy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy registries and return the new payments with their linked bill counts."""
    with dropped(table(spark, data_dir, "legacy_files")) as drop:
        return daily.run_legacy(
            create_scratch_books(spark, data_dir), drop, create_scratch_archive(spark)
        )


def payment_backlog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each backlog payment registry all-or-nothing and return its outcome."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "document_lines")
    return backlog.load_payment_files(books, lines).drop("target", "reason")


def stranded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid backlog payments that are not loaded because their registries are rejected."""
    lines, stored_payments = read_tables(
        spark, data_dir, "document_lines", "payment_register"
    )
    rows = registries.payment_rows(route_lines(lines))
    return reconciliation.find_stranded_payments(rows, stored_payments)


def staged_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load of staged registries and return the outcome for each."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "staged_lines")
    return backlog.resume_staged_load(books, lines).drop("faulty_rows", "reason")


def staged_notice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged notice or receipt file all-or-nothing and return its outcome."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "staged_lines")
    return backlog.load_staged_notices(books, lines).drop("reason")


def stage_and_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the backlog, load the resulting files, and return the outcome for each."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "document_lines")
    with short_lived(spark), temporary_folder(spark, "staged") as folder:
        verdicts = backlog.stage_and_load(books, lines, f"{folder}/files", packed=True)
    return verdicts.withColumnRenamed("file_name", "staged_name").drop("reason")


def payment_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backlog payments with row-level quarantine and return each row's verdict."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "document_lines")
    rows = backlog.load_payment_rows(books, lines)
    return rows.select("file_name", "line_no", "txn_id", "order_id", "verdict")


def refund_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backlog refunds with row-level quarantine and return each row's verdict."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "document_lines")
    rows = backlog.load_refund_rows(books, lines)
    return rows.select("file_name", "line_no", "txn_id", "amount", "verdict")


def notice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backlog notices with row-level quarantine and return each notice's verdict."""
    books = create_scratch_books(spark, data_dir)
    lines = table(spark, data_dir, "document_lines")
    rows = backlog.load_notice_rows(books, lines)
    return rows.select("file_name", "line_no", "notice_id", "order_id", "verdict")

"""Access to a snapshot directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tallybook import schemas
from tallybook.operators.sales import Sales
from tallybook.plans.archive import Archive
from tallybook.session import apply_defaults
from tallybook.sources.books import SEEDED_TABLES, Books
from tallybook.sources.scratch import new_scratch_path

TABLES = {
    "inbox_files": schemas.FILES,
    "legacy_files": schemas.FILES,
    "document_lines": schemas.LINES,
    "staged_lines": schemas.LINES,
    "payment_register": schemas.PAYMENTS,
    "refund_register": schemas.REFUNDS,
    "notices": schemas.NOTICES,
    "notice_items": schemas.NOTICE_ITEMS,
    "bills": schemas.BILLS,
    "bill_items": schemas.BILL_ITEMS,
    "web_orders": schemas.WEB_ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    apply_defaults(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named snapshot tables in the given order."""
    return [table(spark, data_dir, name) for name in names]


def sales(spark: SparkSession, data_dir: str) -> Sales:
    """Read the snapshot's bill and receipt tables."""
    return Sales(
        *read_tables(spark, data_dir, "bill_items", "bills", "notices", "notice_items")
    )


def open_books(spark: SparkSession, data_dir: str, root: str) -> Books:
    """Open :class:`Books` seeded from the snapshot, with changes written under ``root``."""
    return Books(
        spark, root, {name: table_path(data_dir, name) for name in SEEDED_TABLES}
    )


def create_scratch_books(spark: SparkSession, data_dir: str) -> Books:
    """Call :func:`open_books` with a new scratch directory on shared storage."""
    return open_books(spark, data_dir, new_scratch_path(spark, "books"))


def create_scratch_archive(spark: SparkSession) -> Archive:
    """Create an empty archive in a new scratch directory on shared storage."""
    return Archive(spark, new_scratch_path(spark, "archive"))

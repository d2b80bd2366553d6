"""Catalog of all tables that the jobs read and write, stored under one root folder."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallybook import schemas
from tallybook.operators.sales import Sales
from tallybook.provider import DEFAULT_PROVIDER, Provider
from tallybook.schemas import schema_of
from tallybook.session import apply_defaults
from tallybook.sources.table import PartitionedTable, Table

# Tables that can be seeded from a shop's existing data.
SEEDED_TABLES = (
    "payment_register",
    "refund_register",
    "notices",
    "notice_items",
    "bills",
    "bill_items",
    "web_orders",
)

# Each table's sort key is the column that the jobs use for lookups.
_SORT_KEYS = {
    **dict.fromkeys(["payment_register", "refund_register", "notice_items"], "txn_id"),
    **dict.fromkeys(["takings_entries", "sightings"], "txn_id"),
    **dict.fromkeys(["notices", "outbox", "ambiguous_notices"], "notice_id"),
    **dict.fromkeys(["bills", "web_orders", "credits"], "order_id"),
}

# Lineage columns, populated for loaded rows and null for seeded rows.
_SOURCE_FILE = schema_of(source_file=schemas.TEXT)
_SOURCE_LINE = schema_of(_SOURCE_FILE, line_no=schemas.BIGINT)


class Books:
    """Table catalog for one shop and one payment provider.

    Args:
        root: base folder; each table is stored in a sub-folder named after it.
        seeds: paths to initial Parquet data for any of ``SEEDED_TABLES``, keyed by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, str] | None = None,
        provider: Provider = DEFAULT_PROVIDER,
    ):
        seeds = seeds or {}
        if unknown_tables := sorted(set(seeds) - set(SEEDED_TABLES)):
            raise ValueError(f"no such table to seed: {', '.join(unknown_tables)}")
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self.provider = provider

        def table(name: str, schema: StructType, key: str | None = None) -> Table:
            seed_path = seeds.get(name)
            sort_key = _SORT_KEYS.get(name)
            return Table(spark, f"{root}/{name}", schema, seed_path, key, sort_key)

        self.payment_register = table(
            "payment_register", schema_of(schemas.PAYMENTS, _SOURCE_FILE)
        )
        self.refund_register = table(
            "refund_register", schema_of(schemas.REFUNDS, _SOURCE_FILE)
        )
        self.notices = table("notices", schema_of(schemas.NOTICES, _SOURCE_FILE))
        self.notice_items = table(
            "notice_items", schema_of(schemas.NOTICE_ITEMS, _SOURCE_LINE)
        )

        self.bills = table("bills", schemas.BILLS, key="bill_no")
        self.bill_items = table("bill_items", schemas.BILL_ITEMS)
        self.web_orders = table("web_orders", schemas.WEB_ORDERS)
        self.outbox = table("outbox", schemas.OUTBOX)

        self.intake = PartitionedTable(
            spark, f"{root}/intake", schemas.INTAKE, partitioned_by="doc_class"
        )
        self.run_log = table("run_log", schemas.RUN_LOG)
        self.runs = table("runs", schemas.RUNS)

        self.file_quarantine = table("file_quarantine", schemas.FILE_QUARANTINE)
        self.payment_quarantine = table("payment_quarantine", schemas.ROW_QUARANTINE)
        self.refund_quarantine = table("refund_quarantine", schemas.ROW_QUARANTINE)
        self.notice_quarantine = table("notice_quarantine", schemas.NOTICE_QUARANTINE)
        self.ambiguous_notices = table("ambiguous_notices", schemas.AMBIGUOUS_NOTICES)

        self.load_checks = table("load_checks", schemas.LOAD_CHECKS)
        self.planned_links = table("planned_links", schemas.LINK_CHANGES)
        self.planned_renames = table("planned_renames", schemas.RENAMES)
        self.rename_log = table("rename_log", schemas.RENAMES)
        self.removed_items = table("removed_items", self.notice_items.schema)

        self.credits = table("credits", schemas.CREDITS)
        self.bill_notices = table("bill_notices", schemas.BILL_NOTICES)
        self.takings_entries = table("takings_entries", schemas.REVENUE_ENTRIES)
        self.hourly_takings = table("hourly_takings", schemas.HOURLY_REVENUE)
        self.sightings = table("sightings", schemas.TRANSACTION_EVENTS)
        self.confirmations = table("confirmations", schemas.CONFIRMATIONS)

    def __getitem__(self, name: str) -> Table:
        table = vars(self).get(name)
        if not isinstance(table, Table):
            raise KeyError(f"the books have no table {name!r}")
        return table

    def require_no_open_load(self, exclude_run: str | None = None) -> None:
        """Raise if the latest load is incomplete, unless it is ``exclude_run``.

        An interrupted load may have reserved keys for its files that are not yet in the tables.
        """
        latest_run = next(self.run_log.labels(), exclude_run)
        if latest_run != exclude_run and not self.runs.has(latest_run):
            raise RuntimeError(
                f"load {latest_run} was stopped; run its job again first"
            )

    def sales(self) -> Sales:
        """Return the current snapshot of bills and receipts."""
        tables = (self.bill_items, self.bills, self.notices, self.notice_items)
        return Sales(*(table.read() for table in tables))

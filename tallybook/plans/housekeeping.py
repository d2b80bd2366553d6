"""Retention cleanup after the daily job: expire old documents and log entries, keep loaded data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import union_all
from tallybook.plans.archive import Archive, is_within_retention, superseded_paths
from tallybook.provider import ARCHIVE_DAYS
from tallybook.session import run_concurrently
from tallybook.sources.books import Books


def housekeep(
    books: Books, archive: Archive, now: datetime, retention_days: int = ARCHIVE_DAYS
) -> DataFrame:
    """Expire documents and log entries for files received over ``retention_days`` full days ago.

    Intake copies from finished loads expire regardless of age. Log entries for staged files have
    no ``received_at`` and never expire. Loaded rows, bills and status messages are retained, so
    a redelivered expired file loads nothing.

    Nothing is physically deleted. Returns each ``path`` that no table references any more; the
    caller must delete them to reclaim storage and make the expired data unreadable.
    """
    books.require_no_open_load()
    is_retained = is_within_retention("received_at", retention_days, now)
    received_date = F.to_date("received_at")
    run_concurrently(
        books.spark,
        partial(archive.documents.retain, is_retained, received_date),
        partial(
            books.run_log.retain, is_retained | F.isnull("received_at"), received_date
        ),
        partial(books.intake.retain, F.lit(False), received_date),
    )
    obsolete_paths = map(superseded_paths, (books.run_log, books.intake))
    return union_all([archive.disposable(now, retention_days), *obsolete_paths])


def get_file_inventory(books: Books, archive: Archive) -> DataFrame:
    """Return one row per run log entry, plus one per archived document with no log entry."""
    log = books.run_log.read()
    documents = archive.documents.read().withColumnRenamed(
        "received_at", "first_received_at"
    )
    return log.join(documents, ["file_name", "text_md5"], "full").select(
        "file_name",
        F.coalesce("received_at", "first_received_at").alias("received_at"),
        "outcome",
        "rows_loaded",
        "archive_name",
        "text_md5",
    )

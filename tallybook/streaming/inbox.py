"""Ingest streams of incoming files with columns ``file_name``, ``received_at`` and ``content``.

Keys must be unique across the full history, so they are checked against the tables rather than kept
in streaming state. No watermark is needed, and late files are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import documents
from tallybook.plans.archive import Archive
from tallybook.plans.bills import update_bills
from tallybook.plans.daily import (
    DAILY_KINDS,
    apply_daily,
    has_pending_files,
    read_pending_files,
)
from tallybook.plans.load import PAYMENTS, Load, next_label
from tallybook.provider import DEFAULT_PROVIDER, Provider
from tallybook.session import run_concurrently
from tallybook.sources.books import Books
from tallybook.sources.drop_folder import DropFolder
from tallybook.streaming.runner import Schedule


def route_documents(
    folder: str,
    files: DataFrame,
    schedule: Schedule,
    provider: Provider = DEFAULT_PROVIDER,
) -> StreamingQuery:
    """Decode each incoming document once and write it to Parquet, partitioned by ``doc_class``."""
    return schedule.to_parquet(
        documents.read_documents(files, provider), folder, "doc_class"
    )


def load_payments(books: Books, files: DataFrame, schedule: Schedule) -> StreamingQuery:
    """Load each incoming payment registry atomically, in arrival order."""
    return schedule.for_each_batch(files, partial(load_payment_batch, books))


def load_payment_batch(books: Books, files: DataFrame, label: str) -> DataFrame:
    """Load the payment registries in one micro-batch and return the new payments."""
    load = Load(books, label, [PAYMENTS], by_arrival=True, only_these=True)
    load.take_in(documents.read_documents(files, books.provider))
    load.vet()
    run_concurrently(books.spark, partial(load.store, PAYMENTS), load.quarantine)
    load.finish()
    return load.stored(PAYMENTS)


def run_continuously(
    books: Books, archive: Archive, files: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Run the daily pipeline on each micro-batch, processing files in arrival order."""
    job = _ContinuousJob(books, archive)
    job.link_new_bills()
    return schedule.for_each_batch(files, job.load)


def watch_folder(
    books: Books, archive: Archive, drop: DropFolder, schedule: Schedule
) -> StreamingQuery:
    """Like :func:`run_continuously`, but polls a drop folder on each trigger.

    Processed files are removed from the folder, so file names need no tracking and can be reused.
    """
    job = _ContinuousJob(books, archive, drop)

    def process_pending_files() -> None:
        job.link_new_bills()
        files = read_pending_files(books, drop)
        if books.intake.has(interrupted_label := next_label(books, "watch")):
            job.load(files, interrupted_label)
        if has_pending_files(books, drop):
            job.load(files, next_label(books, "watch"))

    return schedule.repeat(books.spark, process_pending_files)


class _ContinuousJob:
    """Runs the daily pipeline per micro-batch.

    A micro-batch links only its own payments, so bills added later need a separate linking pass.
    """

    def __init__(self, books: Books, archive: Archive, drop: DropFolder | None = None):
        self._books = books
        self._archive = archive
        self._drop = drop
        self._linked_basis = None

    def link_new_bills(self) -> None:
        """Link bills to the full payment register on the first call and after bills are added."""
        if (bills_version := self._books.bills.basis()) != self._linked_basis:
            update_bills(self._books, None, self._books.payment_register.read())
            self._linked_basis = bills_version

    def load(self, files: DataFrame, label: str) -> None:
        self.link_new_bills()
        load = Load(self._books, label, DAILY_KINDS, by_arrival=True)
        load.take_in(documents.read_files(files, self._books.provider))
        apply_daily(load, self._archive, self._drop, link_new_only=True)

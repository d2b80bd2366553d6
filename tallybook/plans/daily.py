"""Drop folder ingestion jobs: the daily run, its individual loads, and the legacy run."""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import IntEnum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import zero_if_null
from tallybook.operators import documents, legacy
from tallybook.operators.joins import in_key_range
from tallybook.plans.archive import Archive
from tallybook.plans.bills import update_bills
from tallybook.plans.load import (
    ITEMS,
    LEGACY_PAYMENTS,
    NOTICES,
    PAYMENTS,
    REFUNDS,
    Kind,
    Load,
    next_label,
)
from tallybook.session import run_concurrently
from tallybook.sources.books import Books
from tallybook.sources.drop_folder import DropFolder
from tallybook.sources.scratch import short_lived

DAILY_KINDS = (PAYMENTS, REFUNDS, NOTICES)


class Stage(IntEnum):
    """Stages of a daily run, in execution order."""

    VETTED = auto()
    PAYMENTS_AND_NOTICES_STORED = auto()
    ALL_STORED = auto()
    FINISHED = auto()


def run_daily(
    books: Books, drop: DropFolder, archive: Archive, until: Stage = Stage.FINISHED
) -> DataFrame:
    """Load all pending documents, link and promote bills, and archive. Returns the run log.

    An interrupted run is resumed first from its persisted state; files that have arrived since
    are processed in a separate run.

    Args:
        until: an earlier stage at which to pause, to inspect the tables before resuming.
    """
    load = Load(books, next_label(books, "daily"), DAILY_KINDS)
    load.take_in(documents.read_files(read_pending_files(books, drop), books.provider))
    with short_lived(books.spark):
        apply_daily(load, archive, drop, until)

    if load.resumed and until == Stage.FINISHED and has_pending_files(books, drop):
        return load.log.unionByName(run_daily(books, drop, archive))
    return load.log


def apply_daily(
    load: Load,
    archive: Archive,
    drop: DropFolder | None,
    until: Stage = Stage.FINISHED,
    link_new_only: bool = False,
) -> None:
    """Run the daily stages on a load whose files have already been ingested.

    By default, linking covers the whole register, since a bill may be issued after its payment.
    """
    books = load.books

    def link_and_promote() -> None:
        resolved = load.accepted(NOTICES)
        if not link_new_only:
            update_bills(books, load.label, books.payment_register.read(), resolved)
            return
        payments = load.stored(PAYMENTS)
        key_filter = in_key_range(payments, "order_id") | in_key_range(
            resolved, "bill_no"
        )
        update_bills(books, load.label, payments, resolved, key_filter)

    load.vet()
    if until >= Stage.PAYMENTS_AND_NOTICES_STORED:
        run_concurrently(
            books.spark,
            partial(load.store_and_report, PAYMENTS),
            partial(load.store, NOTICES),
        )
    if until >= Stage.ALL_STORED:
        run_concurrently(
            books.spark,
            link_and_promote,
            partial(load.store, REFUNDS),
            partial(load.store, ITEMS),
            load.quarantine,
            load.announce,
        )
    if until >= Stage.FINISHED:
        _archive_and_finish(load, archive, drop)


def validate_daily(books: Books, files: DataFrame) -> DataFrame:
    """Start a daily run on a table of raw files and stop after validation. Returns the log."""
    load = Load(books, next_label(books, "daily"), DAILY_KINDS)
    load.take_in(documents.read_files(files, books.provider))
    return load.vet()


def load_payment_registries(books: Books, drop: DropFolder) -> DataFrame:
    """Load only the payment registries, without moving any files. Returns the log."""
    return _load_registries(books, drop, PAYMENTS)


def load_refund_registries(books: Books, drop: DropFolder) -> DataFrame:
    """Load only the refund registries, without moving any files. Returns the log."""
    return _load_registries(books, drop, REFUNDS)


def load_notices(books: Books, drop: DropFolder) -> DataFrame:
    """Load only notices and receipts, promote bills and queue status messages. Returns the log."""
    with _validated_load(books, drop, NOTICES) as load:
        load.store(NOTICES)
        run_concurrently(
            books.spark,
            partial(load.store, ITEMS),
            load.quarantine,
            load.announce,
            lambda: update_bills(books, load.label, resolved=load.accepted(NOTICES)),
        )
    return load.log


def run_legacy(books: Books, drop: DropFolder, archive: Archive) -> DataFrame:
    """Load legacy payment registries, link payments to bills, and archive the files.

    Returns the new payments, each with the number of bills it was linked to.
    """
    load = Load(books, next_label(books, "legacy"), [LEGACY_PAYMENTS])
    load.take_in(legacy.read_files(read_pending_files(books, drop), books.provider))
    with short_lived(books.spark):
        load.vet()
        run_concurrently(
            books.spark,
            partial(load.store_and_report, LEGACY_PAYMENTS),
            load.quarantine,
        )
    update_bills(books, load.label, books.payment_register.read())
    _archive_and_finish(load, archive, drop)

    linked_counts = books.bills.written(load.label).groupBy("order_id").count()
    payments = load.stored(LEGACY_PAYMENTS)
    return payments.join(linked_counts, "order_id", "left").select(
        *payments.columns, zero_if_null("count").alias("bills_linked")
    )


def read_pending_files(books: Books, drop: DropFolder) -> DataFrame:
    """List all files in the drop folder, reading only those with the provider's tag."""
    return drop.scan(documents.has_provider_tag(books.provider))


def has_pending_files(books: Books, drop: DropFolder) -> bool:
    """Return whether a run would move any file out of the drop folder."""
    return not drop.scan(F.lit(False)).filter(_is_provider_file(books)).isEmpty()


def _is_provider_file(books: Books) -> Column:
    """Match the files that come from provider emails: documents, signatures and empty parts."""
    is_empty = F.col("size") == 0
    return (
        documents.has_provider_tag(books.provider) | documents.is_signature() | is_empty
    )


@contextmanager
def _validated_load(books: Books, drop: DropFolder, kind: Kind) -> Iterator[Load]:
    """Yield a validated load of one kind, and finish it if the block succeeds."""
    load = Load(books, next_label(books, kind.target), [kind], only_these=True)
    load.take_in(documents.read_files(read_pending_files(books, drop), books.provider))
    with short_lived(books.spark):
        load.vet()
        yield load
    load.finish()


def _load_registries(books: Books, drop: DropFolder, kind: Kind) -> DataFrame:
    with _validated_load(books, drop, kind) as load:
        run_concurrently(books.spark, partial(load.store, kind), load.quarantine)
    return load.log


def _archive_and_finish(load: Load, archive: Archive, drop: DropFolder | None) -> None:
    archive.add(load.files.filter("doc_class IS NOT NULL"), load.label)
    if drop is not None:
        drop.move_out(
            load.files.filter(_is_provider_file(load.books)),
            archive.originals(load.label),
        )
    load.finish()

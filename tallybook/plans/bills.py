"""Jobs that update bills, bill lines, receipts, and the order IDs in the payment register."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import is_true
from tallybook.operators import (
    doubled_receipts,
    fiscal,
    linking,
    order_numbers,
    promotion,
)
from tallybook.operators.joins import union_all
from tallybook.schemas import BIGINT, BILL_ITEMS, BILLS, BOOLEAN, TEXT, schema_of
from tallybook.session import run_concurrently
from tallybook.sources.books import Books
from tallybook.sources.scratch import checkpoint

_FLAG_COLUMNS = ["linked", "promoted"]
_RENAMED_LINES_SCHEMA = schema_of(
    BILL_ITEMS,
    order_id=BIGINT,
    txn_id=BIGINT,
    old_name=TEXT,
    new_name=TEXT,
    candidates=BIGINT,
    renamed=BOOLEAN,
)


def link_payments(books: Books) -> DataFrame:
    """Link every registered payment to its bills. Returns all bills with a ``linked`` flag."""
    payments = books.payment_register.read()
    return _rewrite_bills(
        books,
        "linked",
        linking.is_awaiting_payment(),
        lambda bills: linking.link_bills(bills, payments, books.provider),
    )


def plan_links(books: Books) -> DataFrame:
    """Dry-run :func:`link_payments`: write and return the planned changes without applying them."""
    changes = linking.preview_link_changes(
        books.bills.read(), books.payment_register.read()
    )
    return books.planned_links.replace(changes)


def promote_notified(books: Books) -> DataFrame:
    """Mark each stored notice's bill as paid and queue a status message. Returns all bills."""
    resolved = checkpoint(_read_resolved_notices(books))
    bills, _ = run_concurrently(
        books.spark,
        lambda: _rewrite_bills(
            books,
            "promoted",
            promotion.is_awaiting_promotion(),
            lambda pending_bills: promotion.promote_bills(pending_bills, resolved),
        ),
        lambda: announce(books, resolved),
    )
    return bills


def announce_notices(books: Books) -> DataFrame:
    """Queue a status message for every stored notice that has none yet. Returns the outbox."""
    books.outbox.append_new(
        promotion.build_status_messages(_read_resolved_notices(books)), ["notice_id"]
    )
    return books.outbox.read()


def announce(books: Books, resolved: DataFrame, label: str | None = None) -> None:
    """Idempotently queue a status message for each resolved notice, or record it as ambiguous."""
    messages = promotion.build_status_messages(resolved)
    errors = promotion.ambiguous_notices(resolved)
    run_concurrently(
        books.spark,
        lambda: books.outbox.append_new(messages, ["notice_id"], label),
        lambda: books.ambiguous_notices.append_new(errors, ["notice_id"], label),
    )


def update_bills(
    books: Books,
    label: str | None,
    payments: DataFrame | None = None,
    resolved: DataFrame | None = None,
    key_filter: Column | None = None,
) -> None:
    """Link ``payments`` and promote bills from ``resolved`` notices, writing only affected bills.

    Args:
        key_filter: range predicate on ``order_id`` and ``bill_no``; must cover all affected bills.
    """
    bills = books.bills.read(key_filter).filter(
        linking.is_awaiting_payment() | promotion.is_awaiting_promotion()
    )
    if payments is not None:
        bills = linking.link_bills(bills, payments, books.provider)
    if resolved is not None:
        bills = promotion.promote_bills(bills, resolved)
    is_updated = " OR ".join(flag for flag in _FLAG_COLUMNS if flag in bills.columns)
    books.bills.update(bills.filter(is_updated), label)


def read_bills_with_history(books: Books) -> DataFrame:
    """Read all bills, flagging those :func:`update_bills` has ever ``linked`` or ``promoted``."""
    history = (
        books.bills.changes(schema_of(BILLS, linked=BOOLEAN, promoted=BOOLEAN))
        .groupBy("bill_no")
        .agg(*(F.bool_or(flag).alias(flag) for flag in _FLAG_COLUMNS))
    )
    return (
        books.bills.read().join(history, "bill_no", "left").fillna(False, _FLAG_COLUMNS)
    )


def sync_names(books: Books, min_order: int | None = None) -> DataFrame:
    """Apply fiscal names to bill lines and log each change. Returns all lines, with ``renamed``.

    The log is derived from the written lines and commits the run. A run interrupted between the
    two writes is committed first, and is not repeated unless ``min_order`` has changed.
    """

    def commit_run(label: str) -> DataFrame:
        lines = books.bill_items.written(label, _RENAMED_LINES_SCHEMA)
        books.rename_log.append(fiscal.rename_log(lines), label)
        return lines.select(*BILL_ITEMS.names, "renamed")

    label_prefix = f"sync-{min_order}-"
    last_label = next(books.bill_items.labels("sync-*"), None)
    if last_label and not books.rename_log.has(last_label):
        lines = commit_run(last_label)
        if last_label.startswith(label_prefix):
            return lines
    label = label_prefix + uuid.uuid4().hex
    books.bill_items.replace(_build_renamed_lines(books, min_order), label)
    return commit_run(label)


def plan_renames(books: Books, min_order: int | None = None) -> DataFrame:
    """Dry-run :func:`sync_names`: write and return the planned changes without applying them."""
    return books.planned_renames.replace(
        fiscal.rename_log(_build_renamed_lines(books, min_order))
    )


def backfill_orders(books: Books) -> DataFrame:
    """Backfill stored payments that lack an order ID. Returns the outcome for each such payment."""
    payments = books.payment_register.read()
    plan = checkpoint(order_numbers.plan_backfill(payments))
    books.payment_register.replace(order_numbers.apply_backfill(payments, plan))
    return plan


def repair_receipts(books: Books) -> DataFrame:
    """Remove unpaid duplicate receipt lines from ``notice_items``. Returns each receipt's verdict.

    The lines are first appended idempotently to ``removed_items``, so an interrupted run loses none.
    """
    items = books.notice_items.read()
    verdicts, duplicates = doubled_receipts.detect_duplicate_receipt_lines(
        items, books.notices.read()
    )
    if not (duplicates := checkpoint(duplicates)).isEmpty():
        removed = items.join(duplicates, "item_id", "left_semi")
        books.removed_items.append_new(removed, ["item_id", "txn_id"])
        books.notice_items.replace(items.join(duplicates, "item_id", "left_anti"))
    return verdicts


def _build_renamed_lines(books: Books, min_order: int | None) -> DataFrame:
    sales = books.sales()
    return fiscal.rename_lines(
        sales.bill_items, fiscal.resolve_item_names(sales, min_order)
    )


def _read_resolved_notices(books: Books) -> DataFrame:
    notices = books.notices.read().select("notice_id", "order_id")
    return promotion.resolve_orders(notices, books.web_orders.read())


def _rewrite_bills(
    books: Books,
    flag_column: str,
    is_pending: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to pending bills. Most bills are settled and bypass its join."""
    bills = books.bills.read()
    settled = bills.filter(~is_true(is_pending)).withColumn(flag_column, F.lit(False))
    return books.bills.replace(
        union_all([transform(bills.filter(is_pending)), settled])
    )

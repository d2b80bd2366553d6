"""Update bills incrementally from streams of stored payments and notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import linking, promotion
from tallybook.operators.joins import (
    in_key_range,
    lookup_join,
    filter_by_batch_keys,
    union_all,
)
from tallybook.plans.bills import announce
from tallybook.provider import PAID_STATUS
from tallybook.schemas import BILLS, CREDITS, FILES
from tallybook.session import run_concurrently
from tallybook.sources.books import Books
from tallybook.sources.scratch import checkpoint
from tallybook.streaming.inbox import load_payment_batch
from tallybook.streaming.runner import Schedule


def link_payments(
    books: Books, payments: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Credit each incoming payment to its order's bills that are awaiting payment.

    The lowest ``txn_id`` per order takes precedence regardless of arrival order, so each credit
    records its ``txn_id`` and is superseded if a lower one arrives later.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        first_payments = checkpoint(linking.get_first_payment_per_order(batch))
        in_order_range = in_key_range(first_payments, "order_id")
        existing_credits = (
            filter_by_batch_keys(
                books.credits.read(in_order_range), first_payments, "order_id"
            )
            .groupBy("bill_no")
            .agg(F.min("txn_id").alias("held_txn"))
        )
        candidates = (
            books.bills.read(in_order_range)
            .join(first_payments, "order_id")
            .join(existing_credits, "bill_no", "left")
        )
        should_credit = F.coalesce(
            F.expr("txn_id < held_txn"), linking.is_awaiting_payment()
        )
        _apply_credits(books, candidates.filter(should_credit), label)

    return schedule.for_each_batch(payments, process_batch)


def credit_arriving_bills(
    books: Books, bills: DataFrame, files: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Ingest new bills and payment registries, and credit bills regardless of which arrives first.

    New bills are matched against the payment register, and new payments against pending bills. The
    register rejects a second payment for the same order, so credits are never reversed.
    """

    def match_payments(candidate_bills: DataFrame, payments: DataFrame) -> DataFrame:
        pending_bills = candidate_bills.filter(linking.is_awaiting_payment())
        first_payments = linking.get_first_payment_per_order(
            filter_by_batch_keys(payments, pending_bills, "order_id")
        )
        return lookup_join(pending_bills, first_payments, "order_id", how="inner")

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming_bills = batch.filter("file_name IS NULL").select(BILLS.names)
        new_payments, new_bills = run_concurrently(
            books.spark,
            lambda: load_payment_batch(
                books, batch.select(FILES.names).dropna(), label
            ),
            lambda: books.bills.append(incoming_bills, f"{label}-arrived"),
        )
        new_payment_matches = match_payments(
            books.bills.near(new_payments, "order_id"), new_payments
        )
        new_bill_matches = match_payments(
            new_bills, books.payment_register.near(new_bills, "order_id")
        )
        _apply_credits(
            books, new_payment_matches.union(new_bill_matches).distinct(), label
        )

    return schedule.for_each_batch(union_all([bills, files]), process_batch)


def get_bill_states(books: Books) -> DataFrame:
    """Return credited and pending bills, with ``state`` set to ``credited`` or ``waiting``."""
    credited_bills = get_credited_bills(books).withColumn("state", F.lit("credited"))
    uncredited_bills = books.bills.read().join(
        books.credits.read(), "bill_no", "left_anti"
    )
    pending_bills = uncredited_bills.filter(linking.is_awaiting_payment()).withColumn(
        "state", F.lit("waiting")
    )
    states = union_all([credited_bills, pending_bills])
    return states.select("bill_no", "order_id", "state", *credited_bills.columns[2:-1])


def _apply_credits(books: Books, bills_with_payments: DataFrame, label: str) -> None:
    credits = bills_with_payments.withColumns(
        linking.build_credit_columns(books.provider)
    )
    written_credits = books.credits.append(credits.select(CREDITS.names), label)
    books.bills.update(written_credits.select(BILLS.names), label)


def get_credited_bills(books: Books) -> DataFrame:
    """Return the current state of each bill credited by these streams, with its ``txn_id``."""
    credited_txns = (
        books.credits.read().groupBy("bill_no").agg(F.min("txn_id").alias("txn_id"))
    )
    return (
        books.bills.read()
        .join(credited_txns, "bill_no")
        .select(
            "bill_no",
            "order_id",
            "txn_id",
            "inet_amount",
            "inet_ts",
            "notified",
            "ps_id",
        )
    )


def promote_notified(
    books: Books, notices: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Mark each incoming notice's bill as paid, announce it, and count the notices per bill."""

    def promote_bills(resolved_notices: DataFrame, label: str) -> None:
        notice_stats = resolved_notices.groupBy("bill_no").agg(
            F.count("*").alias("notice_count"),
            F.min("notice_id").alias("first_notice_id"),
        )
        notified_bills = (
            books.bills.near(resolved_notices, "bill_no")
            .join(notice_stats, "bill_no")
            .withColumns(
                {
                    "old_status": F.col("status"),
                    "promoted": promotion.is_awaiting_promotion(),
                }
            )
        )
        promoted_bills = books.bill_notices.append(notified_bills, label).filter(
            "promoted"
        )
        paid_bills = promoted_bills.select(BILLS.names).withColumn(
            "status", F.lit(PAID_STATUS)
        )
        books.bills.update(paid_bills, label)

    def process_batch(batch: DataFrame, label: str) -> None:
        new_notices = batch.select("notice_id", "order_id")
        web_orders = filter_by_batch_keys(
            books.web_orders.near(new_notices, "order_id"), new_notices, "order_id"
        )
        resolved_notices = checkpoint(promotion.resolve_orders(new_notices, web_orders))
        run_concurrently(
            books.spark,
            lambda: promote_bills(resolved_notices, label),
            lambda: announce(books, resolved_notices, label),
        )

    return schedule.for_each_batch(notices, process_batch)


def get_promoted_bills(books: Books) -> DataFrame:
    """Return the bills marked as paid by :func:`promote_notified`, with total notice counts."""
    notice_stats = (
        books.bill_notices.read()
        .groupBy("bill_no")
        .agg(
            F.bool_or("promoted").alias("promoted"),
            F.expr("min(if(promoted, old_status, NULL)) AS old_status"),
            F.sum("notice_count").alias("notice_count"),
            F.min("first_notice_id").alias("first_notice_id"),
        )
        .filter("promoted")
    )
    return notice_stats.join(books.bills.read(), "bill_no").select(
        "bill_no", "old_status", "status", "notice_count", "first_notice_id"
    )

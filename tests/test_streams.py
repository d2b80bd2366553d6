"""Streaming tests for out-of-order arrival, varying batch boundaries, and mid-batch failures."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallybook.queries.snapshot import create_scratch_books, table
from tallybook.sources.drop_folder import DeliveryLayout
from tallybook.sources.scratch import get_shared_folder
from tallybook.sources.table import Table
from tallybook.streaming import bills, inbox, monitors
from tallybook.streaming.runner import Schedule, replay
from tests.support import (
    list_file_names,
    make_files_df,
    overwrite_table,
    letter,
    multiset,
    make_unpaid_bill,
    payment_line,
    payment_registry,
    write_files,
    run_sql,
    values,
)


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a job so that each micro-batch fails once, right after writing to ``failing_table``."""
    original_write = Table._write

    def inject_failure(start_query, failing_table):
        def write_and_fail(table, *args):
            write_result = original_write(table, *args)
            if table is failing_table:
                raise OSError("storage is gone")
            return write_result

        def fail_and_restart(*args):
            with monkeypatch.context() as patch:
                patch.setattr(Table, "_write", write_and_fail)
                with pytest.raises(StreamingQueryException, match="storage is gone"):
                    start_query(*args).awaitTermination()
            return start_query(*args)

        return fail_and_restart

    return inject_failure


def make_reversed_source(spark, data_dir, table_name, order_col):
    return (
        table(spark, data_dir, table_name).withColumn("arrival", -F.col(order_col)),
        "arrival",
    )


def assert_matches_sql(result_df, data_dir, query_name):
    assert multiset(result_df.collect()) == multiset(run_sql(data_dir, query_name)[1])


def test_lower_txn_id_replaces_existing_bill_credit(spark, odd_data, crashing):
    books = create_scratch_books(spark, odd_data)
    start_query = crashing(partial(bills.link_payments, books), books.credits)
    replay(
        start_query,
        make_reversed_source(spark, odd_data, "payment_register", "txn_id"),
        deliveries=3,
    )
    assert_matches_sql(bills.get_credited_bills(books), odd_data, "stream_bill_link")


def test_each_notice_is_published_and_counted_exactly_once(spark, odd_data, crashing):
    books = create_scratch_books(spark, odd_data)
    start_query = crashing(partial(bills.promote_notified, books), books.bills)
    replay(start_query, make_reversed_source(spark, odd_data, "notices", "notice_id"))
    assert_matches_sql(
        bills.get_promoted_bills(books), odd_data, "stream_status_promotion"
    )
    assert_matches_sql(books.outbox.read(), odd_data, "order_status_outbox")


def test_lower_notice_id_reassigns_takings_to_its_hour(spark, odd_data, crashing):
    books = create_scratch_books(spark, odd_data)
    start_query = crashing(
        partial(monitors.keep_hourly_takings, books), books.hourly_takings
    )
    replay(
        start_query,
        make_reversed_source(spark, odd_data, "notices", "notice_id"),
        deliveries=4,
    )
    assert_matches_sql(books.hourly_takings.read(), odd_data, "stream_hourly_takings")


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, books, odd_data):
    notices_df = table(spark, odd_data, "notices")
    for subset_df in (
        notices_df.filter("notice_id >= 50"),
        notices_df.filter("notice_id < 50"),
    ):
        replay(
            partial(monitors.keep_hourly_takings, books),
            (subset_df, "notice_id"),
            deliveries=1,
        )
    assert_matches_sql(books.hourly_takings.read(), odd_data, "stream_hourly_takings")


def test_confirmations_are_independent_of_arrival_order(spark, odd_data, crashing):
    books = create_scratch_books(spark, odd_data)
    replay(
        crashing(partial(monitors.confirm_notices, books), books.sightings),
        (table(spark, odd_data, "notices"), "txn_id"),
        make_reversed_source(spark, odd_data, "payment_register", "txn_id"),
        deliveries=3,
    )
    assert_matches_sql(
        books.confirmations.read(), odd_data, "stream_notice_confirmation"
    )


def test_watched_folder_is_ingested_and_cleared(spark, books, drop, archive, tmp_path):
    def process_available_files():
        schedule = Schedule(str(tmp_path / "progress"))
        inbox.watch_folder(books, archive, drop, schedule).awaitTermination()

    overwrite_table(books.bills, make_unpaid_bill(1, 1))
    overwrite_table(books.web_orders, {"order_id": 1, "bill_no": 1})
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_scratch_files = list_file_names(scratch_dir)
    write_files(
        drop.path,
        {"payreg_b": payment_registry((10, 1)), "_payreg": payment_line(20, 2, "?")},
    )
    process_available_files()

    new_files = {"payreg_a": payment_registry((10, 1)), "payreg_c": letter(100, 10, 1)}
    drop.deliver(make_files_df(spark, new_files).coalesce(1), DeliveryLayout.BUNDLED)
    write_files(drop.path, {"_payreg": payment_line(20, 2)})
    process_available_files()

    assert values(books.payment_register.read(), "source_file") == [
        "_payreg",
        "payreg_b",
    ]
    quarantined_files = values(books.file_quarantine.read(), "file_name", "reason")
    assert quarantined_files == [("_payreg", "bad_value"), ("payreg_a", "known_key")]
    assert values(books.bills.read(), "inet_amount", "status") == [(97, 2)]
    assert values(archive.documents.read(), "file_name") == (
        "_payreg _payreg payreg_a payreg_b payreg_c".split()
    )
    assert list_file_names(drop.path) == []
    assert drop.scan().isEmpty()
    assert list_file_names(scratch_dir) == initial_scratch_files

    overwrite_table(books.bills, make_unpaid_bill(2, 2))
    process_available_files()
    assert values(books.bills.read(), "bill_no", "inet_amount") == [(2, 97)]


def test_running_stream_credits_newly_imported_bills(books, drop, archive, tmp_path):
    overwrite_table(
        books.payment_register, {"txn_id": 10, "order_id": 1, "net_amount": 97}
    )
    schedule = Schedule(str(tmp_path / "progress"), interval="1 second")
    query = inbox.watch_folder(books, archive, drop, schedule)

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not query.awaitTermination(0.2)
            assert time.monotonic() < deadline

    try:
        wait_until(books.bills.has)
        overwrite_table(books.bills, make_unpaid_bill(1, 1))
        wait_until(lambda: values(books.bills.read(), "inet_amount") == [97])
    finally:
        query.stop()

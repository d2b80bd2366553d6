"""Test the output and idempotency of the batch jobs."""

import os
import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallybook import schemas
from tallybook.operators import fiscal, notices, registries
from tallybook.operators.documents import read_documents
from tallybook.operators.routing import route_lines
from tallybook.plans import bills
from tallybook.plans.archive import expire
from tallybook.queries import loading
from tallybook.queries.snapshot import create_scratch_books, sales, table
from tallybook.sources import replay
from tallybook.sources.drop_folder import NUM_SUB_FOLDERS, DropFolder
from tests.support import (
    list_file_names,
    make_files_df,
    make_df,
    letter,
    lines_of,
    multiset,
    payment_registry,
    refund_registry,
    run_sql,
    values,
)


@pytest.fixture
def odd_books(spark, odd_data):
    return create_scratch_books(spark, odd_data)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (bills.link_payments, ["bills"]),
        (bills.promote_notified, ["bills", "outbox", "ambiguous_notices"]),
        (bills.announce_notices, ["outbox"]),
        (bills.backfill_orders, ["payment_register"]),
    ],
)
def test_job_is_idempotent(odd_books, job, tables):
    def snapshot_tables():
        return [multiset(odd_books[name].read().collect()) for name in tables]

    before = snapshot_tables()
    job(odd_books)
    after = snapshot_tables()
    assert all(old != new for old, new in zip(before, after))
    job(odd_books)
    assert snapshot_tables() == after


def test_every_notice_is_written_to_outbox_or_reported_as_ambiguous(odd_books):
    bills.promote_notified(odd_books)
    outbox_ids = values(odd_books.outbox.read(), "notice_id")
    ambiguous_ids = values(odd_books.ambiguous_notices.read(), "notice_id")
    assert sorted(outbox_ids + ambiguous_ids) == values(
        odd_books.notices.read(), "notice_id"
    )


def test_backfill_writes_only_filled_orders(odd_books):
    before = dict(values(odd_books.payment_register.read(), "txn_id", "order_id"))
    filled_df = bills.backfill_orders(odd_books).filter("outcome = 'filled'")
    after = dict(values(odd_books.payment_register.read(), "txn_id", "order_id"))
    assert after == before | dict(values(filled_df, "txn_id", "derived_order"))


def test_dry_run_matches_rename_log(odd_books):
    planned_df = bills.plan_renames(odd_books, min_order=0)
    bills.plan_links(odd_books)
    assert not odd_books.bill_items.has()
    assert not odd_books.bills.has()

    synced_df = bills.sync_names(odd_books, min_order=0)
    assert values(odd_books.rename_log.read()) == values(planned_df)
    assert synced_df.filter("renamed").count() == planned_df.count() > 0
    assert values(odd_books.bill_items.read()) == values(synced_df.drop("renamed"))


def test_sync_retry_after_log_failure_writes_only_the_log(odd_books, monkeypatch):
    planned_renames = values(bills.plan_renames(odd_books))
    with monkeypatch.context() as patch:
        patch.setattr(
            fiscal, "rename_log", Mock(side_effect=OSError("storage is gone"))
        )
        with pytest.raises(OSError, match="storage is gone"):
            bills.sync_names(odd_books)
    items_before_retry = values(odd_books.bill_items.read())

    bills.sync_names(odd_books)
    assert values(odd_books.bill_items.read()) == items_before_retry
    assert values(odd_books.rename_log.read()) == planned_renames


def test_sync_with_wider_order_range_is_not_skipped_after_failed_sync(
    odd_books, monkeypatch
):
    planned_renames = set(values(bills.plan_renames(odd_books, min_order=0)))
    with monkeypatch.context() as patch:
        patch.setattr(
            fiscal, "rename_log", Mock(side_effect=OSError("storage is gone"))
        )
        with pytest.raises(OSError, match="storage is gone"):
            bills.sync_names(odd_books, min_order=70530)
    bills.sync_names(odd_books, min_order=0)
    assert planned_renames <= set(values(odd_books.rename_log.read()))


@pytest.mark.parametrize(("same_price", "payment_system"), [(True, None), (False, 3)])
def test_name_mismatch_filters_apply_independently(
    spark, odd_data, same_price, payment_system
):
    columns, rows = run_sql(odd_data, "name_mismatches")
    filter_column, filter_value = (
        ("same_price", True) if same_price else ("ps_id", payment_system)
    )
    expected = [
        row[:8] for row in rows if row[columns.index(filter_column)] == filter_value
    ]
    report_df = fiscal.name_mismatches(
        sales(spark, odd_data), same_price=same_price, payment_system=payment_system
    )
    assert multiset(report_df.collect()) == multiset(expected)


def test_name_mismatch_report_is_sorted_and_callable_from_sql(spark, odd_data):
    sales_data = sales(spark, odd_data)
    fiscal.register_mismatch_function(sales_data)
    _, reference_rows = run_sql(odd_data, "fiscal_name_mismatch")
    for report_df, min_order in [
        (fiscal.name_mismatches(sales_data, 70530).drop("price"), 70530),
        (spark.sql("SELECT * FROM fiscal_name_mismatch(70530)"), 70530),
        (spark.sql("SELECT * FROM fiscal_name_mismatch(NULL)"), 70520),
        (spark.sql("SELECT * FROM fiscal_name_mismatch()"), 70520),
    ]:
        rows, expected = report_df.collect(), [
            row for row in reference_rows if row[2] >= min_order
        ]
        assert multiset(rows) == multiset(expected)
        assert [(row[2], row[6]) for row in rows] == [
            (row[2], row[6]) for row in expected
        ]


def test_archive_adds_document_once_and_expires_it_after_61_full_days(spark, archive):
    documents_df = read_documents(
        make_files_df(spark, {"payreg_a": "same", "payreg_b": "same"})
    )
    archive.add(documents_df)
    archive.add(documents_df)
    assert values(archive.documents.read(), "archive_name") == [
        "2024-03-07_00_00_00-_payreg_a",
        "2024-03-07_01_00_00-_payreg_b",
    ]

    now = datetime(2024, 3, 7) + timedelta(days=61)
    for expired_count in (1, 0):
        report_df = expire(archive.documents, "text", now=now)
        assert values(report_df.drop("received_day")) == [
            (1, expired_count, 5, 5 * expired_count)
        ]
        assert values(archive.documents.read(), "file_name") == ["payreg_b"]


def test_retention_lists_all_deletable_paths_without_rewriting_retained_days(
    spark, archive
):
    def add_batch(label, *days):
        files_df = make_files_df(spark, {f"payreg_{day}": "text" for day in days})
        received_at = F.expr(
            "make_timestamp_ntz(1970, 1, int(substring(file_name, 8)), 0, 0, 0)"
        )
        archive.add(
            read_documents(files_df.withColumn("received_at", received_at)), label
        )
        for day in days:
            original_path = Path(archive.originals(label), f"payreg_{day}")
            original_path.parent.mkdir(parents=True, exist_ok=True)
            original_path.touch()
            os.utime(original_path, (0, 86_400 * (day - 1)))

    def expire_and_remove(day):
        now = datetime(1970, 1, day)
        expire(archive.documents, "text", 10, now)
        paths = values(archive.disposable(now, 10), "path")
        for path in paths:
            (shutil.rmtree if os.path.isdir(path) else os.remove)(path)
        stored_df = spark.read.parquet(archive.documents.path, recursiveFileLookup=True)
        assert values(stored_df, "file_name") == list_file_names(archive.originals())
        assert values(stored_df, "file_name") == values(
            archive.documents.read(), "file_name"
        )
        return paths, values(stored_df, "file_name", "_metadata.file_path")

    add_batch("old", 1)
    add_batch("mixed", 2, 3, 4)
    add_batch("new", 5)
    _, retained_files = expire_and_remove(13)
    assert [name for name, _ in retained_files] == ["payreg_3", "payreg_4", "payreg_5"]
    assert "/new/" in retained_files[-1][1]
    assert expire_and_remove(13) == ([], retained_files)
    assert expire_and_remove(14)[1] == retained_files[1:]


@pytest.mark.parametrize(
    "query", [loading.refund_registry_load, loading.payment_registry_load]
)
def test_registry_load_tasks_delete_delivered_files(
    spark, odd_data, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        replay, "temporary_folder", lambda *_: nullcontext(str(tmp_path))
    )
    assert not query(spark, odd_data).filter("source_file IS NOT NULL").isEmpty()
    assert list_file_names(tmp_path) == []


def load_large_inbox(spark, folder, monkeypatch, query, registry_texts):
    """Run ``query`` with 2,000 extra synthetic files; return loaded rows and files seen on disk."""
    filler_df = spark.range(2000).selectExpr(
        "'payreg_x' || id", "TIMESTAMP_NTZ'2024-03-07'", "X'41'"
    )
    make_files_df(spark, registry_texts).union(filler_df).write.parquet(
        f"{folder}/inbox_files.parquet"
    )
    make_df(spark, schemas.PAYMENTS, []).write.parquet(
        f"{folder}/payment_register.parquet"
    )
    make_df(spark, schemas.REFUNDS, []).write.parquet(
        f"{folder}/refund_register.parquet"
    )
    disk_files, original_scan = [], DropFolder.scan

    def scan_spy(drop, wanted):
        disk_files.extend(list_file_names(drop.path))
        return original_scan(drop, wanted)

    monkeypatch.setattr(DropFolder, "scan", scan_spy)
    return values(query(spark, str(folder)), "txn_id", "source_file"), disk_files


def test_refund_load_from_large_inbox_creates_few_files(spark, tmp_path, monkeypatch):
    registry_texts = {f"payreg_{n}": refund_registry(n, n + 1) for n in (1, 2, 3)}
    query = loading.refund_registry_load
    loaded_rows, disk_files = load_large_inbox(
        spark, tmp_path, monkeypatch, query, registry_texts
    )
    assert loaded_rows == [
        (1, "payreg_1"),
        (2, "payreg_1"),
        (3, "payreg_3"),
        (4, "payreg_3"),
    ]
    assert len(disk_files) == NUM_SUB_FOLDERS


def test_payment_load_from_large_inbox_creates_few_files(spark, tmp_path, monkeypatch):
    registry_texts = {
        f"payreg_{txn}": payment_registry((txn, 10 + txn // 2)) for txn in (1, 2, 3)
    }
    query = loading.payment_registry_load
    loaded_rows, disk_files = load_large_inbox(
        spark, tmp_path, monkeypatch, query, registry_texts
    )
    assert loaded_rows == [(1, "payreg_1"), (2, "payreg_2")]
    assert len(disk_files) == NUM_SUB_FOLDERS

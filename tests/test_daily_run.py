"""Integration tests for the daily run on a real drop folder. All emails are synthetic."""

import re
from decimal import Decimal
from pathlib import Path

import pytest

from tallybook.plans import daily
from tallybook.schemas import schema_of
from tallybook.sources.drop_folder import DropFolder, DeliveryLayout
from tallybook.sources.scratch import checkpoint, get_shared_folder
from tallybook.sources.storage import list_files
from tallybook.sources.table import Table
from tests.support import (
    list_file_names,
    make_files_df,
    overwrite_table,
    final_plan,
    letter,
    lines_of,
    make_unpaid_bill,
    payment_line,
    payment_registry,
    write_files,
    refund_registry,
    values,
)

INBOX_FILES = {
    "notes.txt": "not ours",
    "payreg_1": payment_registry((10, 1), (20, 2))
    .replace("\n", "\r\n")
    .encode("cp1251"),
    "payreg_2": payment_registry((30, 3), (40, 4, "1.505")),
    "payreg_3": refund_registry(10),
    "payreg_4": letter(100, 10, 1, "7 Кран 1*100.00 руб.", "7 Кран 1*100.00 руб."),
    "payreg_5": letter(200, 20, 2, "7 Кран много*1 руб."),
    "payreg_6": letter(300, 30, 3),
    "payreg_7": payment_registry(),
    "payreg_8": "> " + letter(400, 40, 4),
    "smime_payreg.p7s": b"\x30\x82",
}


@pytest.fixture(autouse=True)
def shop(books, drop):
    overwrite_table(
        books.bills,
        make_unpaid_bill(1, 1),
        make_unpaid_bill(2, 2, status=5),
        make_unpaid_bill(3, 3),
    )
    overwrite_table(
        books.web_orders, *({"order_id": n, "bill_no": n} for n in (1, 2, 3, 3))
    )
    write_files(drop.path, INBOX_FILES)


def assert_inbox_processed_once(books, drop, archive):
    assert values(books.payment_register.read(), "txn_id", "source_file") == [
        (10, "payreg_1"),
        (20, "payreg_1"),
    ]
    assert values(books.refund_register.read(), "txn_id") == [10]
    assert values(books.notices.read(), "notice_id") == [100, 200]
    assert values(books.notice_items.read(), "txn_id") == [10, 10]
    assert values(books.outbox.read()) == [(100, 1, 2), (200, 2, 2)]
    assert values(books.bills.read(), "bill_no", "inet_amount", "status") == [
        (1, Decimal(97), 2),
        (2, Decimal(97), 5),
        (3, None, 0),
    ]
    assert values(
        books.load_checks.read(), "check", "txn_id", "inet_amount", "would_link"
    ) == [
        ("bill", 10, None, True),
        ("bill", 20, None, True),
        ("register", 10, None, None),
        ("register", 20, None, None),
    ]
    assert values(books.file_quarantine.read(), "file_name", "target", "reason") == [
        ("payreg_2", "payment_register", "bad_value"),
        ("payreg_5", "notice_items", "bad_value"),
        ("payreg_6", "notices", "ambiguous_order"),
        ("payreg_8", "notices", "no_notice"),
    ]
    assert values(archive.documents.read(), "file_name") == list(INBOX_FILES)[1:-1]
    assert list_file_names(drop.path) == ["notes.txt"]


def test_daily_run_is_idempotent(books, drop, archive):
    log_df = daily.run_daily(books, drop, archive)
    assert [outcome for _, outcome in values(log_df, "file_name", "outcome")] == (
        "ignored loaded refused loaded loaded loaded refused empty refused ignored".split()
    )
    assert_inbox_processed_once(books, drop, archive)
    originals_dir = Path(archive.originals("daily-000001"))
    assert list_file_names(originals_dir) == list(INBOX_FILES)[1:]
    assert (originals_dir / "payreg_1").read_bytes() == INBOX_FILES["payreg_1"]

    write_files(drop.path, INBOX_FILES)
    for table in (
        books.run_log,
        books.runs,
        books.intake,
        books.bills,
        books.notice_items,
    ):
        table.compact()
    assert sum(values(daily.run_daily(books, drop, archive), "rows_loaded")) == 0
    assert_inbox_processed_once(books, drop, archive)


@pytest.mark.parametrize("layout", DeliveryLayout)
def test_handles_both_delivery_layouts(spark, books, archive, tmp_path, layout):
    drop = DropFolder(spark, str(tmp_path / "delivered"))
    drop.deliver(make_files_df(spark, INBOX_FILES), layout)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = list_file_names(scratch_dir)
    log_df = daily.run_daily(books, drop, archive)

    assert list_file_names(scratch_dir) == files_before
    assert values(drop.scan(), "file_name", "content") == [("notes.txt", b"not ours")]
    assert "2024-03-07_04_00_00-_payreg_4" in values(
        archive.documents.read(), "archive_name"
    )
    class_totals_df = log_df.groupBy("doc_class").sum("rows_loaded", "items_loaded")
    loaded = {doc_class: counts for doc_class, *counts in values(class_totals_df)}
    assert loaded["payments"] == [books.payment_register.read().count(), 0]
    assert loaded["refunds"] == [books.refund_register.read().count(), 0]
    assert loaded["notice"] == [
        books.notices.read().count(),
        books.notice_items.read().count(),
    ]


def test_handles_special_file_names_and_empty_files(spark, books, archive, tmp_path):
    (folder := tmp_path / "awkward").mkdir()
    payments = {"_payreg_1": payment_line(10, 1), ".payreg_2": payment_line(20, 2)}
    write_files(folder, {**payments, "payreg_0": "", "Re: photo.jpg": b"\xff\xd8"})
    log_df = daily.run_daily(books, DropFolder(spark, str(folder)), archive)
    assert values(log_df, "file_name", "outcome") == [
        (".payreg_2", "loaded"),
        ("Re: photo.jpg", "ignored"),
        ("_payreg_1", "loaded"),
        ("payreg_0", "ignored"),
    ]
    assert values(books.payment_register.read(), "txn_id") == [10, 20]
    assert list_file_names(folder) == ["Re: photo.jpg"]


def test_unreadable_document_is_quarantined(spark, books, drop, monkeypatch):
    listing_df = checkpoint(list_files(spark, drop.path))
    monkeypatch.setattr(
        "tallybook.sources.drop_folder.list_files", lambda *_: listing_df
    )
    Path(drop.path, "payreg_2").unlink()
    daily.load_payment_registries(books, drop)
    assert values(books.payment_register.read(), "txn_id") == [10, 20]
    assert values(books.file_quarantine.read(), "file_name", "reason") == [
        ("payreg_2", "unreadable")
    ]


def test_recovers_from_repeated_failures_without_duplicates(
    books, drop, archive, monkeypatch
):
    original_write = Table._write

    for failing_table in (books.notices, books.bills, archive.documents, books.runs):

        def failing_write(table, *args):
            if table is failing_table:
                raise OSError("storage is gone")
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", failing_write)
        with pytest.raises(OSError, match="storage is gone"):
            daily.run_daily(books, drop, archive)
        assert failing_table is books.runs or list_file_names(drop.path) == list(
            INBOX_FILES
        )

    monkeypatch.undo()
    daily.run_daily(books, drop, archive)
    assert_inbox_processed_once(books, drop, archive)
    assert list(books.runs.labels()) == ["daily-000001"]


def test_load_notices_updates_bill_status_without_linking_payments(books, drop):
    daily.load_notices(books, drop)
    assert values(books.bills.read(), "status", "inet_amount") == [
        (0, None),
        (2, None),
        (5, None),
    ]
    assert values(books.outbox.read(), "notice_id") == [100, 200]
    assert list_file_names(drop.path) == list(INBOX_FILES)


def test_parser_scans_use_partition_pruning(spark, books, writes):
    daily.validate_daily(books, make_files_df(spark, INBOX_FILES))
    plans = "\n".join(map(final_plan, writes.values()))
    text_scans = re.findall(r"FileScan parquet \[[^\]]*\b(?:text|line)#.*", plans)
    assert text_scans
    assert [scan for scan in text_scans if "PartitionFilters: []" in scan] == []
    assert books.intake.read().columns == books.intake.schema.names


def test_load_checks_outbox_and_bills_are_derived_from_persisted_tables(
    books, drop, archive, writes
):
    daily.run_daily(books, drop, archive)
    for table, expected_sources in [
        (books.load_checks, {"payment_register", "bills"}),
        (books.outbox, {"notices"}),
        (books.bills, {"payment_register", "notices", "bills"}),
    ]:
        (written_df,) = (
            df for folder, df in writes.items() if f"{table.path}/daily-" in folder
        )
        assert {
            Path(file).parents[2].name for file in written_df.inputFiles()
        } == expected_sources


EDGE_CASE_FILES = {
    "payreg_a": letter(100, 10, "", "7 Кран 1*100.00 руб."),
    "payreg_b": letter(200, 20, 9).replace("payer@", "7 Кран 1*5 руб. "),
    "payreg_c": letter(200, 30, 1, "7 Кран 1*100.00 руб."),
    "payreg_d": "",
}


def assert_edge_cases_processed_once(books):
    assert values(books.outbox.read()) == [(100, None, 2), (200, 9, 2)]
    assert values(books.notice_items.read(), "txn_id") == [10]
    assert values(books.file_quarantine.read(), "file_name", "reason") == [
        ("payreg_c", "taken_key")
    ]
    assert books.bills.changes().isEmpty() and books.load_checks.read().isEmpty()


def test_handles_missing_orders_duplicate_notice_and_empty_inbox(
    spark, books, archive, tmp_path
):
    drop = DropFolder(spark, str(tmp_path / "odd"))
    drop.deliver(make_files_df(spark, EDGE_CASE_FILES))
    daily.run_daily(books, drop, archive)
    assert daily.run_daily(books, drop, archive).isEmpty()
    assert_edge_cases_processed_once(books)


def test_restart_parses_only_data_not_yet_stored(books, drop, archive, writes):
    daily.run_daily(books, drop, archive, until=daily.Stage.PAYMENTS_AND_NOTICES_STORED)

    def capture_parsed_columns(stage):
        writes.clear()
        daily.run_daily(books, drop, archive, until=stage)
        output_roots = (books.root, archive.path)
        return [
            df.columns
            for folder, df in writes.items()
            if not folder.startswith(output_roots)
        ]

    parsed_columns = capture_parsed_columns(daily.Stage.ALL_STORED)
    assert sorted(
        ("refund_id" in names, "item_name" in names) for names in parsed_columns
    ) == [
        (False, True),
        (True, False),
    ]
    assert capture_parsed_columns(daily.Stage.FINISHED) == []
    assert_inbox_processed_once(books, drop, archive)


def test_handles_missing_orders_and_duplicate_notice_across_restarts(
    spark, books, archive, tmp_path
):
    drop = DropFolder(spark, str(tmp_path / "odd"))
    drop.deliver(make_files_df(spark, EDGE_CASE_FILES))
    for stage in daily.Stage:
        daily.run_daily(books, drop, archive, until=stage)
    assert_edge_cases_processed_once(books)

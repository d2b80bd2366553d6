"""Tests for the command-line interface. All emails are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallybook import schemas
from tallybook.cli import main
from tests.support import (
    list_file_names,
    overwrite_table,
    make_df,
    letter,
    make_unpaid_bill,
    payment_line,
    payment_registry,
    write_files,
    refund_registry,
    values,
)


def test_legacy_command_links_payment_to_bill_with_custom_provider(
    spark, books, drop, archive, tmp_path, capsys
):
    make_df(spark, schemas.BILLS, [make_unpaid_bill(1, 7)]).write.parquet(
        str(tmp_path / "bills")
    )
    main(["put-table", "bills", str(tmp_path / "bills"), "--books", books.root])

    row = payment_line(10, 7, shop="other.example") + "; Заказ;"
    write_files(
        drop.path,
        {"daily_1": row.encode("cp1251"), "daily_2": "no rows", "payreg": row},
    )
    path_args = ["--books", books.root, "--drop", drop.path, "--archive", archive.path]
    provider_args = [
        "--file-tag",
        "daily",
        "--shop",
        "other.example",
        "--payment-system",
        "9",
    ]
    main(["legacy", *path_args, *provider_args])

    assert "Заказ" in capsys.readouterr().out
    assert values(books.bills.read(), "inet_amount", "ps_id") == [(97, 9)]
    assert values(archive.documents.read(), "doc_class") == ["empty", "payments"]
    assert list_file_names(drop.path) == ["payreg"]


def test_processes_backlog_with_individual_commands(spark, books, drop, tmp_path):
    overwrite_table(books.bills, make_unpaid_bill(1, 7))
    overwrite_table(books.web_orders, {"order_id": 7, "bill_no": 1})
    overwrite_table(
        books.bill_items,
        {"bill_no": 1, "item_no": 1, "item_name": "5 кран", "qty": Decimal(2)},
    )
    write_files(drop.path, {"payreg_1": payment_line(10, 7)})
    staging_dir, lines_dir, result_dir = (
        str(tmp_path / name) for name in ("staged", "lines", "result")
    )
    Path(staging_dir).mkdir()
    write_files(
        staging_dir,
        {"a-notices.csv": "100^^^10^^7\n", "a-items.csv": "10^5 Кран^2^50\n"},
    )

    main(["decode", "--drop", drop.path, "--to", lines_dir])
    for command in [
        ["backlog", "payment-files", "--input", lines_dir, "--parquet"],
        ["backlog", "staged-notices", "--input", staging_dir],
        ["link"],
        ["promote"],
        ["sync-names", "--min-order", "0"],
        ["compact", "bills"],
        ["get-table", "bills", "--output", result_dir],
    ]:
        main([*command, "--books", books.root])

    assert values(spark.read.parquet(result_dir), "inet_amount", "status") == [(97, 2)]
    assert values(books.rename_log.read(), "old_name", "new_name") == [
        ("5 кран", "5 Кран")
    ]


def test_converts_and_loads_notice_emails(spark, books, drop, tmp_path):
    write_files(
        drop.path, {"letter.txt": letter(1, 2, 3, "7 Кран 1*5 руб.", "8 Щуп 2*6 руб.")}
    )
    headers_dir = str(tmp_path / "headers")
    items_dir = str(tmp_path / "items")
    main(
        [
            "convert-notices",
            "--input",
            drop.path,
            "--headers",
            headers_dir,
            "--items",
            items_dir,
        ]
    )
    assert values(
        spark.read.text(f"{headers_dir}/letter.txt-notices.csv"), "value"
    ) == ["1^2024-03-05 10:00:00^300.00^2^payer@mail.example #3^3"]
    items_df = spark.read.text(f"{items_dir}/letter.txt-items.csv")
    assert values(items_df, "value") == ["2^7 Кран^1^5", "2^8 Щуп^2^6"]

    for folder in (headers_dir, items_dir):
        main(["backlog", "staged-notices", "--input", folder, "--books", books.root])
    assert values(books.notices.read(), "notice_id", "order_id") == [(1, 3)]
    assert values(books.notice_items.read(), "item_name") == ["7 Кран", "8 Щуп"]


def test_exported_registries_with_same_date_load_independently(books, drop, tmp_path):
    write_files(
        drop.path,
        {"a": payment_registry((10, 1)), "b": payment_registry((20, 2), (30, 3, "?"))},
    )
    staging_dir = str(tmp_path / "staged")
    main(["export", "payments", "--input", drop.path, "--to", staging_dir])
    write_files(staging_dir, {"stray.csv": "1;2"})
    main(
        ["backlog", "staged-registries", "--input", staging_dir, "--books", books.root]
    )

    loaded = values(books.payment_register.read(), "txn_id", "source_file")
    assert loaded == [(10, "2024-03-05-a-payments.csv")]
    assert values(books.file_quarantine.read(), "file_name", "reason") == [
        ("2024-03-05-b-payments.csv", "bad_value"),
        ("stray.csv", "unknown_layout"),
    ]


def test_stage_and_load_is_idempotent(spark, books, drop, tmp_path):
    overwrite_table(books.bills, make_unpaid_bill(1, 7))
    overwrite_table(books.web_orders, {"order_id": 7, "bill_no": 1})
    registries = {
        "a": payment_line(10, 7),
        "b": payment_line(11, 7),
        "c": refund_registry(10, 10),
    }
    write_files(
        drop.path,
        {**registries, "d": letter(5, 10, 7, "7 Кран 1*5 руб.", "8 Щуп 2*6 руб.")},
    )

    def run_stage_and_load(name):
        path_args = [
            "--to",
            str(tmp_path / name),
            "--output",
            str(tmp_path / f"{name}-result"),
        ]
        main(
            ["stage-and-load", "--input", drop.path, "--books", books.root, *path_args]
        )
        return values(
            spark.read.parquet(path_args[-1]), "file_name", "outcome", "rows_loaded"
        )

    assert run_stage_and_load("first") == [
        ("2024-03-06-c-returns.csv", "repeated_key", 0),
        ("d-items.csv", "loaded", 2),
        ("d-notices.csv", "loaded", 1),
        ("undated-a-payments.csv", "loaded", 1),
        ("undated-b-payments.csv", "taken_key", 0),
    ]
    assert [rows_loaded for _, _, rows_loaded in run_stage_and_load("second")] == [
        0
    ] * 5
    assert values(books.bills.read(), "inet_amount", "status") == [(97, 2)]
    assert values(books.outbox.read()) == [(5, 7, 2)]
    assert values(books.file_quarantine.read(), "reason") == [
        "repeated_key",
        "taken_key",
    ]


def test_query_command_writes_result(spark, small_data, tmp_path):
    main(
        [
            "query",
            "fee_tariff_fit",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "AC" in values(spark.read.parquet(str(tmp_path / "out")), "payment_type")


def test_missing_folder_argument_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["daily", "--books", "somewhere"])
    assert "--drop" in capsys.readouterr().err

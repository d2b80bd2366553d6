"""Test cleanup after the daily run. The inbox files are synthetic."""

import os
import shutil
from datetime import datetime, timedelta

from tallybook.plans.daily import run_daily
from tallybook.plans.housekeeping import get_file_inventory, housekeep
from tests.support import (
    list_file_names,
    make_files_df,
    payment_registry,
    write_files,
    values,
)

INBOX_FILES = {
    "payreg_old": payment_registry((10, 1)),
    "payreg_recent": payment_registry((20, 2)),
}


def test_expiry_purges_file_keeps_loaded_rows_and_rejects_reload(
    spark, books, drop, archive
):
    drop.deliver(make_files_df(spark, INBOX_FILES))
    run_daily(books, drop, archive)

    # The first file is exactly 61 days old, and the second is one hour newer.
    now = datetime(2024, 3, 7) + timedelta(days=61)
    paths = values(housekeep(books, archive, now), "path")
    managed_folders = (archive.path, books.run_log.path, books.intake.path)
    assert all(
        path.startswith(managed_folders) and os.path.exists(path) for path in paths
    )
    for path in paths:
        (shutil.rmtree if os.path.isdir(path) else os.remove)(path)

    def read_file_names(table):
        df = spark.read.schema(table.schema).parquet(
            table.path, recursiveFileLookup=True
        )
        return values(df, "file_name")

    assert (
        read_file_names(archive.documents)
        == read_file_names(books.run_log)
        == ["payreg_recent"]
    )
    assert read_file_names(books.intake) == []
    assert list_file_names(archive.originals()) == ["payreg_recent"]
    assert housekeep(books, archive, now).isEmpty()
    assert values(get_file_inventory(books, archive), "outcome", "archive_name") == [
        ("loaded", "2024-03-05-_payreg_recent")
    ]

    write_files(
        drop.path,
        {
            "payreg_old": INBOX_FILES["payreg_old"],
            "payreg_x": payment_registry((30, 3)),
        },
    )
    assert values(run_daily(books, drop, archive), "file_name", "reason") == [
        ("payreg_old", "known_key"),
        ("payreg_x", None),
    ]
    assert values(books.payment_register.read(), "txn_id") == [10, 20, 30]

"""Test tables, drop folders and text files."""

import os
from contextlib import nullcontext
from datetime import datetime
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from zipfile import ZipFile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallybook.schemas import BIGINT, FILES, TEXT, schema_of
from tallybook.sources import drop_folder, packs, replay, storage
from tallybook.sources import table as table_module
from tallybook.sources.drop_folder import DropFolder, DeliveryLayout
from tallybook.sources.scratch import checkpoint, get_shared_folder
from tallybook.sources.table import Table, exponential_search
from tests.support import (
    list_file_names,
    make_files_df,
    make_df,
    lines_of,
    write_files,
    values,
)

SCHEMA = schema_of(id=BIGINT, name=TEXT)


def rows(spark, **ids):
    return make_df(
        spark, SCHEMA, ({"id": key, "name": name} for name, key in ids.items())
    )


@pytest.fixture
def table(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    rows(spark, a=1, b=2).write.parquet(seed_path)
    return Table(
        spark,
        str(tmp_path / "a table v1.0"),
        SCHEMA,
        seed_path,
        key="id",
        sorted_by="id",
    )


def test_labelled_write_is_idempotent(spark, table):
    table.append(rows(spark, c=3), "monday")
    retry_df = table.append(rows(spark, other=4), "monday")
    assert values(retry_df, "name") == ["c"]
    assert values(table.read(), "name") == ["a", "b", "c"]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, "monday")
    assert values(table.read(), "name") == ["a", "b"]

    table.replace(rows(spark, c=3), "monday")
    assert values(table.read(), "name") == ["c"]
    assert values(spark.read.parquet(table.seed), "name") == ["a", "b"]


def test_read_returns_latest_update_before_and_after_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLD_PARTS", 3)
    initial_df = table.read()
    for name in ("z", "y", "x", "w"):
        table.update(rows(spark, **{name: 1}), name)
        assert values(table.read()) == [(1, name), (2, "b")]
    assert list(table.labels()) == ["w", "x", "y", "z"]
    assert [Path(folder).parent.name for folder in table.superseded()] == [
        "x",
        "y",
        "z",
    ]
    table.compact()
    assert values(table.read()) == [(1, "w"), (2, "b")]
    assert values(initial_df, "name") == ["a", "b"]


def test_read_cost_stays_bounded_as_history_grows(spark, table, monkeypatch):
    calls, hadoop_path = [], storage.hadoop_path
    monkeypatch.setattr(
        storage, "hadoop_path", lambda *args: calls.append(1) or hadoop_path(*args)
    )

    costs = []
    for row_id in range(3, 40):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        calls.clear()
        costs.append((len(table.read().inputFiles()), len(calls)))
    assert max(n_files for n_files, _ in costs[-8:]) <= max(
        n_files for n_files, _ in costs[:8]
    )
    assert max(n_calls for _, n_calls in costs) < 16
    assert values(table.read(), "id") == list(range(1, 40))
    assert values(table.changes(), "id") == list(range(3, 40))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 9, 1000])
def test_exponential_search_finds_largest_matching_number(count):
    assert exponential_search(lambda number: number <= count) == count


def test_only_new_keys_are_appended(spark, table):
    table.append_new(rows(spark, again=2, c=3), ["id"])
    assert values(table.read(), "name") == ["a", "b", "c"]


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(spark, c=3), "../elsewhere")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_loose_file_uses_mtime_as_received_at(drop):
    write_files(drop.path, {"-a (2)+%20": b"\xff"})
    os.utime(Path(drop.path, "-a (2)+%20"), (0, 86_400))
    assert values(drop.scan(), *FILES.names) == [
        ("-a (2)+%20", datetime(1970, 1, 2), b"\xff")
    ]


@pytest.mark.parametrize("layout", DeliveryLayout)
def test_delivery_preserves_names_timestamps_and_content(spark, drop, layout):
    safe_files = {
        ".a": b"4",
        "_hidden": b"2",
        "a:b": b"3",
        "empty": b"",
        "plain.gz": b"\x00\xff",
    }
    files_df = make_files_df(
        spark, {**safe_files, "../up": b"1", "..": b"5", "я" * 200: b"6"}
    )
    drop.deliver(files_df, layout)
    assert values(drop.scan(), *FILES.names) == values(files_df)
    assert list_file_names(drop.path) == (
        list(safe_files) if layout == DeliveryLayout.LOOSE else []
    )


@pytest.mark.parametrize("count", [10, 6000])
def test_delivery_of_any_size_writes_individual_files(spark, drop, count):
    received_at = "TIMESTAMP_NTZ'2024-03-31 02:30:00.000001'"
    files_df = (
        spark.range(count)
        .selectExpr("string(id)", received_at, "X'41'")
        .toDF(*FILES.names)
    )
    drop.deliver(files_df)
    assert len(list_file_names(drop.path)) == count
    assert values(drop.scan(), *FILES.names) == values(files_df)


def test_scan_opens_only_matching_files_and_tolerates_unreadable_ones(
    spark, drop, monkeypatch
):
    write_files(
        drop.path,
        {"wanted": "a", "other": "b", os.fsdecode(b"\xf4\xee"): "c", "gone": "d"},
    )
    listing_df = checkpoint(storage.list_files(spark, drop.path))
    monkeypatch.setattr(drop_folder, "list_files", lambda *_: listing_df)
    Path(drop.path, "gone").unlink()
    assert values(
        drop.scan(F.col("file_name") != "other"), "file_name", "content", "unreadable"
    ) == [
        ("(not UTF-8)", None, True),
        ("gone", None, True),
        ("other", None, False),
        ("wanted", b"a", False),
    ]


def test_move_out_never_overwrites(drop, tmp_path):
    target = tmp_path / "handled"
    target.mkdir()
    write_files(target, {"a": "old"})
    write_files(drop.path, {"a": "new", "b": "only"})
    drop.move_out(checkpoint(drop.scan()), str(target))
    assert (target / "a").read_text() == "old"
    assert (list_file_names(drop.path), list_file_names(target)) == (["a"], ["a", "b"])


def test_drop_folder_supports_bundles_on_hadoop_only_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri())
    drop = DropFolder(spark, "viewfs://shop/data/drop")
    drop.deliver(make_files_df(spark, {"a": "text"}), DeliveryLayout.BUNDLED)
    drop.move_out(checkpoint(drop.scan()), "viewfs://shop/data/handled")
    assert drop.scan().isEmpty()
    assert values(
        spark.read.parquet(str(tmp_path / "handled" / "bundles")), "content"
    ) == [b"text"]

    write_files(tmp_path / "drop", {"loose": "text"})
    with pytest.raises(OSError, match="out of PyArrow's reach"):
        drop.scan()


def test_tasks_delete_replayed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        replay, "temporary_folder", lambda *_: nullcontext(str(tmp_path))
    )
    with replay.dropped(make_files_df(spark, dict.fromkeys("abcdef", "text"))) as drop:
        assert list_file_names(drop.path) == list("abcdef")
    assert os.listdir(tmp_path) == []


def test_scan_distributes_sub_folders_evenly_across_tasks(spark, drop):
    num_tasks = spark.sparkContext.defaultParallelism
    for index in range(2 * num_tasks):
        (folder := Path(drop.path, str(index))).mkdir()
        write_files(folder, {f"file {index}": "text"})
    assert (
        values(drop.scan().groupBy(F.spark_partition_id()).count(), "count")
        == [2] * num_tasks
    )


def test_delivery_groups_writes_by_sub_folder(spark, drop, monkeypatch):
    monkeypatch.setattr(
        drop_folder, "for_each_task", writer := Mock(wraps=storage.for_each_task)
    )
    received_at = "TIMESTAMP_NTZ'2037-12-31 23:59:59.999999' - make_dt_interval(int(id), 0, 0, id / 7)"
    files_df = (
        spark.range(2000)
        .selectExpr("string(id)", received_at, "X'41'")
        .toDF(*FILES.names)
    )
    drop.deliver(files_df)
    folder_groups = groupby(
        row.sub_folder for row in writer.call_args.args[0].collect()
    )
    assert len(list(folder_groups)) == drop_folder.NUM_SUB_FOLDERS
    assert values(drop.scan(), *FILES.names) == values(files_df)


def test_move_out_creates_each_folder_once(spark, drop, tmp_path, monkeypatch):
    write_files(drop.path, dict.fromkeys("abc", "text"))
    files_df = checkpoint(drop.scan())
    file_system = Mock(wraps=storage.task_path(spark, drop.path)[0])
    monkeypatch.setattr(drop_folder, "task_path", lambda _, path: (file_system, path))
    monkeypatch.setattr(
        drop_folder, "for_each_task", lambda df, action: action(df.collect())
    )
    drop.move_out(files_df, str(tmp_path / "handled"))
    file_system.create_dir.assert_called_once()
    assert list_file_names(tmp_path / "handled") == list("abc")


def test_packed_delivery_deduplicates_raw_files(spark, drop):
    received_at = (
        "TIMESTAMP_NTZ'2024-03-31 02:30:00.000001' + make_dt_interval(0, 0, 0, id / 7)"
    )
    files_df = (
        spark.range(3000)
        .selectExpr("string(id)", received_at, "X'FF00'")
        .toDF(*FILES.names)
    )
    drop.deliver(files_df.union(files_df), packed=True)
    archives = list(map(ZipFile, Path(drop.path).rglob("*.zip")))
    assert len(archives) == drop_folder.NUM_SUB_FOLDERS
    members = sorted(
        (name, pack.read(name)) for pack in archives for name in pack.namelist()
    )
    assert members == values(files_df, "file_name", "content")
    assert values(drop.scan(), *FILES.names) == values(files_df)


def test_pack_files_starts_new_zip_at_size_limit(monkeypatch):
    monkeypatch.setattr(packs, "PACK_BYTES", 2000)
    files = [(str(index), bytes(1000), 100 * index) for index in range(5)]
    unpacked = list(map(packs.unpack_files, packs.pack_files(files)))
    assert unpacked == [files[:2], files[2:4], files[4:]]


def test_zip_corruption_is_reported_without_blocking_other_files(drop):
    # Both the corrupt member and the truncated archive are synthetic.
    (pack,) = packs.pack_files(
        [("bad", b"spoilt", 0), ("in/good", b"a", None), ("other", b"b", 0)]
    )
    (folder := Path(drop.path, "packs")).mkdir()
    write_files(
        folder, {"a.zip": pack.replace(b"spoilt", b"SPOILT"), "cut.zip": pack[:50]}
    )
    os.utime(folder / "a.zip", (0, 86_400))
    files_df = drop.scan(F.col("file_name") != "other")
    assert values(files_df, "file_name", "content", "unreadable") == [
        ("bad", None, True),
        ("cut.zip", None, True),
        ("good", b"a", False),
        ("other", None, False),
    ]
    assert values(files_df.filter("file_name = 'good'"), "received_at") == [
        datetime(1970, 1, 2)
    ]


def test_move_out_moves_zip_and_keeps_unselected_members_in_drop_folder(
    drop, spark, tmp_path
):
    (pack,) = packs.pack_files([("ours", b"a", 1000), ("foreign", b"b", 2000)])
    (folder := Path(drop.path, "packs")).mkdir()
    write_files(folder, {"a.zip": pack})
    files_df = checkpoint(drop.scan())
    target = DropFolder(spark, str(tmp_path / "handled"))
    unselected_files = values(files_df.filter("file_name = 'foreign'"), *FILES.names)
    for _ in range(2):
        drop.move_out(files_df.filter("file_name = 'ours'"), target.path)
        assert values(drop.scan(), *FILES.names) == unselected_files
        assert values(target.scan()) == values(files_df)

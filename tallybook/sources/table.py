"""A Parquet table with atomic, idempotent writes.

Each write goes to a new folder under its label and becomes visible once a numbered commit file in
``_commits`` references it. That file also lists the *parts* (data folders) in the new snapshot, so
readers don't need to list the commit history. Small parts are compacted as they accumulate. Nothing
is overwritten or deleted, so a failed write leaves the table unchanged. The label acts as an
idempotency key: a write whose label is already committed is skipped, so an interrupted job or a
replayed micro-batch can safely rerun. Concurrent writers are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook.operators.joins import in_key_range, filter_by_batch_keys, union_all
from tallybook.sources import storage

# Number of similarly sized parts that triggers compaction. Parts that are already large are skipped.
FOLD_PARTS = 8
LARGE_PART_BYTES = 1 << 30


class _Part(NamedTuple):
    folder: str  # <label>/<commit number>.<attempt>
    mode: str
    size: int


class _Commit(NamedTuple):
    folder: str
    mode: str
    parts: list[_Part]  # oldest first

    @property
    def label(self) -> str:
        return self.folder.partition("/")[0]


_SEED_PART = _Part("", "seed", LARGE_PART_BYTES)


def exponential_search(predicate: Callable[[int], bool]) -> int:
    """Return the largest positive integer that satisfies ``predicate``, or 0, in O(log n) calls.

    ``predicate`` must be monotonic: once false, it stays false for all larger integers.
    """
    limit = 1
    while predicate(limit):
        limit *= 2
    return (
        bisect_left(
            range(limit), True, limit // 2 + 1, key=lambda number: not predicate(number)
        )
        - 1
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table backed by a commit log.

    Attributes:
        path: the root folder for all writes.
        seed: existing read-only Parquet data that provides the table's initial rows.
        key: the primary key column that :meth:`update` matches on.
        sorted_by: the integer column used for lookups. Automatic and full compactions sort by it,
            so that range filters can skip most of the compacted files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    seed: str | None = None
    key: str | None = None
    sorted_by: str | None = None

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        Args:
            condition: a filter on immutable columns. It is also pushed down to the update parts.
        """
        parts = self._parts()
        condition = F.lit(True) if condition is None else condition
        base_rows = self._scan(part for part in parts if part.mode != "update").filter(
            condition
        )
        if not (update_parts := [part for part in parts if part.mode == "update"]):
            return base_rows
        unchanged_rows = base_rows.join(
            self._scan(update_parts).filter(condition), self.key, "left_anti"
        )
        return unchanged_rows.select(self.schema.names).unionByName(
            self._latest(update_parts, condition)
        )

    def near(self, batch: DataFrame, *keys: str) -> DataFrame:
        """Read the rows that may match a materialized ``batch`` on any of ``keys``, by key range."""
        return self.read(in_key_range(batch, *keys))

    def newest_rows(self) -> DataFrame:
        """Read the last non-empty part, which holds the max of a monotonically increasing column."""
        parts = self._parts()
        while len(parts) > 1 and self._scan(parts[-1:]).isEmpty():
            parts.pop()
        return self._scan(parts[-1:])

    def own_columns(self, rows: DataFrame) -> DataFrame:
        """Select the columns of ``rows`` that are in the table schema."""
        return rows.select([name for name in self.schema.names if name in rows.columns])

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as written. Missing columns are read as null."""
        return self._write(rows, "append", label)

    def append_new(
        self, rows: DataFrame, keys: list[str], label: str | None = None
    ) -> DataFrame:
        """Append only the rows whose ``keys`` aren't already in the table."""
        if self._parts():
            existing_rows = (
                self.near(rows, self.sorted_by)
                if self.sorted_by in keys
                else self.read()
            )
            rows = rows.join(
                filter_by_batch_keys(existing_rows, rows, *keys), keys, "left_anti"
            ).select(rows.columns)
        return self.append(rows, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written, including extra columns."""
        return self._write(rows, "replace", label)

    def update(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows`` by primary key without rewriting existing data (merge-on-read)."""
        if self.key is None:
            raise ValueError(f"{self.path} has no key to update by")
        return self._write(rows, "update", label)

    def retain(self, condition: Column, split_by: Column) -> None:
        """Keep only the rows that match ``condition``, rewriting just the partially matching parts.

        The rewritten rows form one part per value of ``split_by``, a date or numeric expression.
        """
        if not (parts := self._parts()):
            return
        match_flags = union_all(
            self._scan([part]).select(
                F.lit(i).alias("at"), condition.eqNullSafe(True).alias("passes")
            )
            for i, part in enumerate(parts)
        )
        outcomes = set(map(tuple, match_flags.distinct().collect()))
        unchanged_parts = [
            part for i, part in enumerate(parts) if (i, False) not in outcomes
        ]
        parts_to_rewrite = [
            part for i, part in enumerate(parts) if {(i, True), (i, False)} <= outcomes
        ]
        if unchanged_parts != parts:
            folder = self._new_folder("retained")
            retained_rows = (
                self._scan(parts_to_rewrite)
                .filter(condition)
                .withColumn("split", split_by)
            )
            retained_rows.hint("rebalance", "split").write.partitionBy("split").parquet(
                self._place(folder)
            )
            names = sorted(storage.list_folder_names(self.spark, self._place(folder)))
            new_parts = [
                self._part(f"{folder}/{name}", "retain")
                for name in names
                if "=" in name
            ]
            self._commit(_Commit(folder, "retain", new_parts + unchanged_parts))

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Sort ``rows`` by the lookup column if set, or else rebalance, for evenly sized files."""
        return (
            rows.orderBy(self.sorted_by) if self.sorted_by else rows.hint("rebalance")
        )

    def compact(self) -> None:
        """Rewrite the table as one plain Parquet folder."""
        part = self._store(self.in_order(self.read()), "folded", "replace")
        self._commit(_Commit(part.folder, "fold", [part]))

    def labels(self, pattern: str = "*") -> Iterator[str]:
        """Return the labels of committed writes that match a glob ``pattern``, newest first."""
        writes = self._commits("append", "replace", "update")
        return (write.label for write in writes if fnmatchcase(write.label, pattern))

    def has(self, label: str | None = None) -> bool:
        """Return whether the write with ``label`` (or any write, if omitted) is committed."""
        return bool(self._find(label)) if label else self._is_committed(1)

    def written(self, label: str, schema: StructType | None = None) -> DataFrame:
        """Read the rows written under ``label``. Pass ``schema`` to include extra columns."""
        return self._scan(self._find(label), schema)

    def changes(self, schema: StructType | None = None) -> DataFrame:
        """Read the rows of all appends and updates. Pass ``schema`` to include extra columns."""
        return self._scan(self._commits("append", "update"), schema)

    def basis(self) -> list[str]:
        """Return a version token that changes on appends and overwrites, but not on updates."""
        return [part.folder for part in self._parts() if part.mode != "update"]

    def superseded(self) -> list[str]:
        """Return the paths of old parts that the current snapshot no longer references."""
        all_folders = {
            part.folder for commit in self._commits() for part in commit.parts
        }
        active_folders = {part.folder for part in [*self._parts(), _SEED_PART]}
        return sorted(map(self._place, all_folders - active_folders))

    def _write(self, rows: DataFrame, mode: str, label: str | None) -> DataFrame:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[^\W_][\w-]*", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        if not (written := self._find(label)):
            written = [self._store(rows, label, mode)]
            parts = written if mode == "replace" else self._parts() + written
            self._commit(_Commit(written[0].folder, mode, parts))
            self._fold(parts, mode)
        return self._scan(written, rows.schema)

    def _fold(self, parts: list[_Part], mode: str) -> None:
        """Run size-tiered compaction on the newest parts with the given ``mode``.

        Selection stops at a part that is already large or over twice the size of all newer ones
        combined, so write amplification and part count grow only logarithmically with the history.
        """
        candidates = []
        for part in (part for part in reversed(parts) if part.mode == mode):
            if (
                part.size >= LARGE_PART_BYTES
                or candidates
                and part.size > 2 * sum(p.size for p in candidates)
            ):
                break
            candidates.insert(0, part)
        if len(candidates) >= FOLD_PARTS:
            rows = (
                self._latest(candidates, F.lit(True))
                if mode == "update"
                else self._scan(candidates)
            )
            compacted_part = self._store(self.in_order(rows), "folded", mode)
            unchanged_parts = [part for part in parts if part not in candidates]
            self._commit(
                _Commit(
                    compacted_part.folder, "fold", [*unchanged_parts, compacted_part]
                )
            )

    def _latest(self, update_parts: list[_Part], condition: Column) -> DataFrame:
        if len(update_parts) == 1:
            return self._scan(update_parts).filter(condition)
        versions = (
            self._scan([part]).withColumn("turn", F.lit(i))
            for i, part in enumerate(update_parts)
        )
        row_num = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("turn"))
        )
        latest_rows = (
            union_all(versions)
            .filter(condition)
            .withColumn("age", row_num)
            .filter("age = 1")
        )
        return latest_rows.select(self.schema.names)

    def _scan(self, parts: Iterable, schema: StructType | None = None) -> DataFrame:
        paths = (
            self._place(part.folder) if part.folder else self.seed for part in parts
        )
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _store(self, rows: DataFrame, label: str, mode: str) -> _Part:
        folder = self._new_folder(label)
        rows.write.parquet(self._place(folder))
        return self._part(folder, mode)

    def _part(self, folder: str, mode: str) -> _Part:
        return _Part(
            folder, mode, storage.folder_bytes(self.spark, self._place(folder))
        )

    def _new_folder(self, label: str) -> str:
        return f"{label}/{exponential_search(self._is_committed) + 1}.{uuid.uuid4().hex[:8]}"

    def _commit(self, commit: _Commit) -> None:
        staging_path = self._place(f"{commit.folder}/_commit")
        number = _parse_commit_number(commit.folder)
        if self._is_committed(number):
            raise RuntimeError(f"another job has written to {self.path} meanwhile")
        storage.write_text_file(self.spark, staging_path, json.dumps(commit))
        storage.make_folder(self.spark, self._place("_commits"))
        storage.move(self.spark, staging_path, self._place(f"_commits/{number}"))

    def _is_committed(self, number: int) -> bool:
        return storage.exists(self.spark, self._place(f"_commits/{number}"))

    def _read_commit(self, number: int) -> _Commit:
        commit_json = storage.read_text_file(
            self.spark, self._place(f"_commits/{number}")
        )
        folder, mode, parts = json.loads(commit_json)
        return _Commit(folder, mode, [_Part(*part) for part in parts])

    def _commits(self, *modes: str) -> Iterator[_Commit]:
        """Return the commits newest first, optionally filtered by ``modes``."""
        commits = map(
            self._read_commit, range(exponential_search(self._is_committed), 0, -1)
        )
        return (commit for commit in commits if commit.mode in modes or not modes)

    def _parts(self) -> list[_Part]:
        latest_commit = next(self._commits(), None)
        return latest_commit.parts if latest_commit else [_SEED_PART] * bool(self.seed)

    def _find(self, label: str) -> list[_Commit]:
        """Return the successful commit for ``label`` as a one-element list, or an empty list."""
        attempts = [
            f"{label}/{name}"
            for name in storage.list_folder_names(self.spark, self._place(label))
        ]
        commit_numbers = filter(
            self._is_committed, set(map(_parse_commit_number, attempts))
        )
        return [
            commit
            for commit in map(self._read_commit, commit_numbers)
            if commit.folder in attempts
        ]

    def _place(self, name: str) -> str:
        return f"{self.path}/{name}"


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned on ``partitioned_by``, a low-cardinality column most reads filter on."""

    partitioned_by: str = field(kw_only=True)

    def _scan(self, parts: Iterable, schema: StructType | None = None) -> DataFrame:
        # Partition discovery handles one root path at a time and puts the partition column last.
        scan, schema = super()._scan, schema or self.schema
        scans = [scan([part], schema) for part in parts] or [scan([], schema)]
        return union_all(scans).select(schema.names)

    def _store(self, rows: DataFrame, label: str, mode: str) -> _Part:
        folder = self._new_folder(label)
        storage.write_partitioned(rows, self.partitioned_by, self._place(folder))
        return self._part(folder, mode)


def _parse_commit_number(folder: str) -> int:
    return int(folder.partition("/")[2].partition(".")[0])

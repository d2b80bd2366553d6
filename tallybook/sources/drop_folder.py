"""Landing zone for attachments delivered by the mail system."""

import io
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.schemas import BIGINT, BINARY, BOOLEAN, FILES, TEXT, schema_of
from tallybook.session import run_concurrently
from tallybook.sources.packs import ZipMember, pack_files, unpack_files
from tallybook.sources.storage import (
    for_each_row,
    for_each_task,
    is_folder,
    list_files,
    make_folder,
    map_rows,
    move,
    list_folder_names,
    require_task_path,
    source_file_name,
    task_path,
)

BUNDLES = "bundles"
PACKS = "packs"
NUM_SUB_FOLDERS = 64

_SCAN_SCHEMA = schema_of(FILES, origin=TEXT, size=BIGINT, unreadable=BOOLEAN)
_IS_BUNDLED = f"origin LIKE '{BUNDLES}/%'"
_IS_PACKED = f"origin LIKE '{PACKS}/%.zip'"
_IS_LOOSE = f"({_IS_BUNDLED} OR {_IS_PACKED}) IS NOT TRUE"
_READ_ATTEMPTS = 3
_FILE_BATCH_SIZE = 128
# Requires a valid file name and a timestamp that every file system can represent.
_IS_WRITABLE_AS_FILE = r"""file_name NOT RLIKE r'[/\x00]|^\.{0,2}\z' AND octet_length(file_name) < 256
    AND year(received_at) BETWEEN 1970 AND 2037"""
# Epoch nanoseconds, computed from the timestamp's fields to be independent of session time zone.
_RECEIVED_NANOSECONDS = """bigint(1000000000 * extract(SECOND FROM received_at)) + 60000000000
    * (1440 * unix_date(date(received_at)) + 60 * hour(received_at) + minute(received_at))"""


def sub_folder_name(number: int) -> str:
    """Return the name of one of the ``NUM_SUB_FOLDERS`` hash buckets for loose files or packs."""
    return f"{number:02x}"


class DeliveryLayout(Enum):
    """Storage layout of a delivery. The jobs process both layouts the same way."""

    LOOSE = auto()
    BUNDLED = auto()


@dataclass(frozen=True)
class DropFolder:
    """A folder of uniquely named raw files on shared storage.

    A loose file is stored directly in the folder or any sub-folder, and its UTC modification time
    is used as ``received_at``. A bundled file is a row of a Parquet file under ``bundles/`` with
    the columns ``file_name``, ``received_at`` and ``content``. Scans pick up every file regardless
    of name or size, so files should be written elsewhere and moved in once complete.

    Small files may also arrive in ZIP archives (packs) under ``packs/``. Members use their own
    timestamp, falling back to the pack's. A task reads a whole pack at once, so keep packs small.
    """

    spark: SparkSession
    path: str

    def scan(self, wanted: Column | None = None) -> DataFrame:
        """Return all files with the bundle columns plus ``origin``, ``size`` and ``unreadable``.

        Tasks list the folder on every evaluation, so materialize the result before reusing it.

        Args:
            wanted: predicate on ``file_name``. Loose files that don't match are not opened and
                have null content.
        """
        has_bundles = bool(list_folder_names(self.spark, f"{self.path}/{BUNDLES}"))
        is_reachable = task_path(self.spark, self.path)[0] is not None
        if not is_reachable and list_folder_names(self.spark, self.path) == [BUNDLES]:
            return self._bundled()
        wanted = F.lit(True) if wanted is None else wanted
        files = self._loose(wanted)
        if self._has_packs():
            files = files.unionByName(self._packed(wanted))
        return files.unionByName(self._bundled()) if has_bundles else files

    def deliver(
        self,
        files: DataFrame,
        layout: DeliveryLayout = DeliveryLayout.LOOSE,
        packed: bool = False,
    ) -> None:
        """Write a DataFrame of raw files to the folder, preserving names, timestamps and content.

        Loose files are hashed into sub-folders and require a mounted folder so their modification
        time can be set. A file with an unsupported name or timestamp falls back to a bundle.

        Args:
            packed: write each sub-folder's files as packs, so disk usage scales with total size
                rather than file count.
        """
        if layout == DeliveryLayout.BUNDLED:
            self._add_bundles(files)
            return
        if not self.is_mounted():
            raise OSError(
                f"{self.path} can't record when a loose file came; deliver bundles"
            )
        make_folder(self.spark, self.path)
        file_system, root = require_task_path(self.spark, self.path)
        delivery_id = uuid.uuid4().hex

        def write_loose(rows: Iterator[tuple]) -> None:
            for sub_folder, folder_rows in groupby(rows, itemgetter(0)):
                os.makedirs(
                    folder := f"{root}/{sub_folder_name(sub_folder)}", exist_ok=True
                )
                for _, name, content, mtime_ns in folder_rows:
                    with io.FileIO(f"{folder}/{name}", "w") as file:
                        while content:
                            content = content[file.write(content) :]
                    os.utime(file.name, ns=(mtime_ns, mtime_ns))

        def write_packed(rows: Iterator[tuple]) -> None:
            for sub_folder, folder_rows in groupby(rows, itemgetter(0)):
                file_system.create_dir(
                    folder := f"{root}/{PACKS}/{sub_folder_name(sub_folder)}"
                )
                deduplicated = (
                    next(group)[1:] for _, group in groupby(folder_rows, itemgetter(1))
                )
                _write_packs(deduplicated, file_system, f"{folder}/{delivery_id}")

        writable_files = files.filter(_IS_WRITABLE_AS_FILE).selectExpr(
            f"int(pmod(xxhash64(file_name), {NUM_SUB_FOLDERS})) AS sub_folder",
            "file_name",
            "content",
            f"{_RECEIVED_NANOSECONDS} AS nanoseconds",
        )
        # Distribute sub-folders evenly across tasks, which write them sequentially. Sorting makes
        # the output deterministic, so a retried task rewrites the same packs.
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, NUM_SUB_FOLDERS
        )
        writable_files = writable_files.repartitionById(
            num_partitions, F.col("sub_folder")
        )
        writable_files = writable_files.sortWithinPartitions(writable_files.columns)
        write_partition = write_packed if packed else write_loose
        run_concurrently(
            self.spark,
            lambda: for_each_task(writable_files, write_partition),
            lambda: self._add_bundles(files.filter(f"NOT ({_IS_WRITABLE_AS_FILE})")),
        )

    def is_mounted(self) -> bool:
        """Return whether every node accesses the folder through its local file system."""
        return isinstance(task_path(self.spark, self.path)[0], LocalFileSystem)

    def move_out(self, files: DataFrame, destination: str) -> None:
        """Move only the given files from a materialized scan to a folder on the same file system.

        Files that already exist in ``destination`` are skipped. No file is ever overwritten, and
        an interrupted move is safe to retry even if a new file has since arrived with an old name.
        """
        file_system, root = task_path(self.spark, self.path)
        _, target_root = task_path(self.spark, destination)

        def move_partition(origins: Iterator[tuple[str]]) -> None:
            ensure_dir = cache(file_system.create_dir)
            for (origin,) in origins:
                paths = [f"{root}/{origin}", f"{target_root}/{origin}"]
                source, target = file_system.get_file_info(paths)
                if source.is_file and target.type == FileType.NotFound:
                    ensure_dir(os.path.dirname(paths[1]))
                    file_system.move(*paths)

        if file_system is not None:
            loose_origins = files.filter(_IS_LOOSE).select("origin").dropna()
            for_each_task(loose_origins, move_partition)
        if self._has_packs():
            self._move_packs(files.filter(_IS_PACKED), destination)
        if list_folder_names(self.spark, f"{self.path}/{BUNDLES}"):
            self._move_bundles(
                files.filter(_IS_BUNDLED).select("origin", "file_name"), destination
            )

    def _has_packs(self) -> bool:
        return is_folder(self.spark, f"{self.path}/{PACKS}")

    def _move_packs(self, files: DataFrame, destination: str) -> None:
        """Move whole packs, first copying any members not in ``files`` to new packs."""
        file_system, root = require_task_path(self.spark, self.path)
        _, target_root = task_path(self.spark, destination)

        def move_pack(origin: str, names: list[str]) -> None:
            paths = [f"{root}/{origin}", f"{target_root}/{origin}"]
            to_move = set(names)
            source, target = file_system.get_file_info(paths)
            if source.is_file and target.type == FileType.NotFound:
                with file_system.open_input_file(paths[0]) as file:
                    members = unpack_files(file.read()) or []
                remaining = (
                    member for member in members if _base_name(member[0]) not in to_move
                )
                _write_packs(
                    remaining, file_system, f"{paths[0].removesuffix('.zip')}-rest"
                )
                file_system.create_dir(os.path.dirname(paths[1]))
                file_system.move(*paths)

        for_each_row(
            files.groupBy("origin").agg(F.collect_list("file_name")), move_pack
        )

    def _move_bundles(self, files: DataFrame, destination: str) -> None:
        """Move whole bundles, first copying any rows not in ``files`` to new bundles."""
        bundled_files = self._bundled()
        origins = files.select("origin").distinct()
        unaffected_files = bundled_files.join(origins, "origin", "left_anti").select(
            files.columns
        )
        remaining = bundled_files.join(
            files.union(unaffected_files), "file_name", "left_anti"
        )
        self._add_bundles(remaining.select(FILES.names))
        make_folder(self.spark, f"{destination}/{BUNDLES}")
        for (origin,) in origins.toLocalIterator():
            move(self.spark, f"{self.path}/{origin}", f"{destination}/{origin}")

    def _add_bundles(self, files: DataFrame) -> None:
        if not files.isEmpty():
            files.write.mode("append").parquet(f"{self.path}/{BUNDLES}")

    def _bundled(self) -> DataFrame:
        bundles = self.spark.read.schema(FILES).parquet(f"{self.path}/{BUNDLES}")
        origin = F.concat(F.lit(f"{BUNDLES}/"), source_file_name())
        metadata = {
            "origin": origin,
            "size": F.length("content"),
            "unreadable": F.lit(False),
        }
        return bundles.withColumns(metadata)

    def _packed(self, wanted: Column) -> DataFrame:
        """Read all pack members. A pack that can't be opened is itself reported as unreadable."""
        fetch = self._fetcher()

        def read_pack(origin: str, size: int, modified_at) -> Iterator[tuple]:
            if (members := unpack_files(fetch(origin) or b"")) is None:
                yield _base_name(origin), modified_at, None, origin, size, True
            for name, content, mtime_ns in members or ():
                received_at = modified_at if mtime_ns is None else mtime_ns // 1000
                size = None if content is None else len(content)
                yield _base_name(
                    name
                ), received_at, content, origin, size, content is None

        packs = (
            list_files(self.spark, f"{self.path}/{PACKS}")
            .withColumn("origin", F.concat(F.lit(f"{PACKS}/"), "origin"))
            .filter(_IS_PACKED)
            .repartition(self.spark.sparkContext.defaultParallelism)
        )
        files = map_rows(packs, read_pack, _SCAN_SCHEMA, _FILE_BATCH_SIZE)
        return files.withColumn("content", F.when(wanted, F.col("content")))

    def _fetcher(self) -> Callable[[str], bytes | None]:
        """Build an executor-side reader that returns an origin's bytes, or None if unreadable."""
        file_system, root = require_task_path(self.spark, self.path)
        is_mounted = self.is_mounted()

        def open_file(path: str):
            return io.FileIO(path) if is_mounted else file_system.open_input_file(path)

        def fetch(origin: str) -> bytes | None:
            for _ in range(_READ_ATTEMPTS):
                with suppress(OSError), open_file(f"{root}/{origin}") as file:
                    return file.read()
            return None

        return fetch

    def _loose(self, wanted: Column) -> DataFrame:
        fetch = self._fetcher()

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _FILE_BATCH_SIZE):
                    chunk = batch.slice(start, _FILE_BATCH_SIZE)
                    contents = [
                        origin and fetch(origin)
                        for origin in chunk["opened"].to_pylist()
                    ]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        listing = (
            list_files(self.spark, self.path)
            .filter(_IS_LOOSE)
            .withColumn(
                "file_name",
                F.expr("substring_index(nvl(origin, '(not UTF-8)'), '/', -1)"),
            )
            .withColumn("opened", F.when(wanted, F.col("origin")))
            .selectExpr(
                "file_name", "modified_at AS received_at", "origin", "size", "opened"
            )
        )
        is_unreadable = F.expr(
            "origin IS NULL OR opened IS NOT NULL AND content IS NULL"
        )
        files = listing.mapInArrow(
            read_contents, schema_of(listing.schema, content=BINARY)
        )
        return files.withColumn("unreadable", is_unreadable).select(_SCAN_SCHEMA.names)


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


def _write_packs(
    files: Iterable[ZipMember], file_system: FileSystem, path_prefix: str
) -> None:
    for number, pack in enumerate(pack_files(files)):
        with file_system.open_output_stream(f"{path_prefix}-{number}.zip") as file:
            file.write(pack)

"""File system utilities for operations that Spark's readers and writers don't cover."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.schemas import BIGINT, TEXT, TIME, schema_of
from tallybook.session import temporary_settings

LISTING = schema_of(origin=TEXT, size=BIGINT, modified_at=TIME)
_MAX_OPEN_FILES = 8
_ROW_GROUP_BYTES = 128 << 20  # Parquet's default


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, qualified_path = hadoop_path(spark, path)
    return fs.exists(qualified_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, qualified_path = hadoop_path(spark, path)
    return fs.isDirectory(qualified_path)


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it doesn't exist."""
    fs, qualified_path = hadoop_path(spark, folder)
    entries = fs.listStatus(qualified_path) if fs.exists(qualified_path) else []
    return [entry.getPath().getName() for entry in entries]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, qualified_path = hadoop_path(spark, folder)
    return fs.getContentSummary(qualified_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, qualified_path = hadoop_path(spark, path)
    fs.mkdirs(qualified_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, qualified_path = hadoop_path(spark, path)
    with closing(fs.open(qualified_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, qualified_path = hadoop_path(spark, path)
    with closing(fs.create(qualified_path, False)) as file:
        file.write(bytearray(text.encode()))


def write_partitioned(rows: DataFrame, column: str, folder: str) -> None:
    """Write Parquet partitioned by a low-cardinality ``column``.

    Each task uses concurrent output writers to avoid a sort. The row group size is reduced so that
    the writers together buffer no more than a single writer would by default.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    with temporary_settings(rows.sparkSession, writer_conf):
        writer = rows.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // _MAX_OPEN_FILES
        )
        writer.partitionBy(column).parquet(folder)


def source_file_name() -> Column:
    """Return each row's source file name, decoded because Spark reports it percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. No-op if ``source`` is missing or ``target`` exists."""
    fs, src = hadoop_path(spark, source)
    _, dst = hadoop_path(spark, target)
    if fs.exists(src) and not fs.exists(dst) and not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def task_path(spark: SparkSession, path: str) -> tuple[FileSystem | None, str]:
    """Return a PyArrow file system and path for use on executors.

    The file system is ``None`` if PyArrow can't resolve ``path``.
    """
    _, qualified_path = hadoop_path(spark, path)
    try:
        return FileSystem.from_uri(
            qualified_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)
        )
    except (pa.ArrowException, OSError):
        return None, path


def require_task_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Like :func:`task_path`, but raises ``OSError`` if PyArrow can't resolve ``path``."""
    fs, fs_path = task_path(spark, path)
    if fs is None:
        raise OSError(
            f"single files at {path} are out of PyArrow's reach; use Parquet there"
        )
    return fs, fs_path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively, with ``origin`` (relative path), ``size`` and ``modified_at`` (UTC).

    Unlike Spark's file sources, this includes hidden and empty files. One task lists the top level,
    and its sub-folders are then distributed evenly across tasks. Non-UTF-8 names become null.
    """
    fs, root = require_task_path(spark, path)

    def list_entries(folder: str, recursive: bool) -> Iterator[tuple]:
        for entry in fs.get_file_info(FileSelector(folder, recursive=recursive)):
            try:
                relative_path = entry.path[len(root) + 1 :]
            except UnicodeDecodeError:
                relative_path = None
            if entry.is_file:
                yield relative_path, entry.size, entry.mtime_ns // 1000
            elif entry.type == FileType.Directory and not recursive:
                yield relative_path, None, None

    def expand_entry(
        relative_path: str | None, size: int | None, modified_at
    ) -> Iterable[tuple]:
        is_folder = relative_path and size is None
        return (
            list_entries(f"{root}/{relative_path}", True)
            if is_folder
            else [(relative_path, size, modified_at)]
        )

    top_level_entries = map_rows(
        spark.range(1, numPartitions=1), lambda _: list_entries(root, False), LISTING
    )
    num_partitions = spark.sparkContext.defaultParallelism
    return map_rows(
        top_level_entries.repartition(num_partitions), expand_entry, LISTING
    )


def map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: StructType,
    batch_size: int = 2048,
) -> DataFrame:
    """Flat-map ``func`` over each row's values. Intended for file I/O on executors."""
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches):
        for batch in batches:
            inputs = zip(*(column.to_pylist() for column in batch.columns))
            results = (result for values in inputs for result in func(*values))
            while chunk := list(islice(results, batch_size)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.mapInArrow(process_batches, schema)


def for_each_task(rows: DataFrame, action: Callable[[Iterator[tuple]], None]) -> None:
    """Call ``action`` with each partition's rows as tuples. Task retries call it again."""

    def process_batches(batches):
        values = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        action(chain.from_iterable(values))
        yield from ()

    rows.mapInArrow(process_batches, schema_of(done=TEXT)).write.format("noop").mode(
        "append"
    ).save()


def for_each_row(rows: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row's values. Task retries call it again."""

    def process_partition(partition_rows: Iterator[tuple]) -> None:
        for values in partition_rows:
            action(*values)

    for_each_task(rows, process_partition)

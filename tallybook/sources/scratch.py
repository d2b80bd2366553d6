"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.storage import hadoop_path, write_partitioned

# Thread-local property holding the folder for intermediate results. Concurrent jobs inherit it.
_TEMP_FOLDER_KEY = "tallybook.shortLivedFolder"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallybook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tallybook/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    fs, qualified_path = hadoop_path(spark, folder)
    fs.mkdirs(qualified_path)
    try:
        yield folder
    finally:
        fs.delete(qualified_path, True)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpointed and materialized data to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_TEMP_FOLDER_KEY)
    with temporary_folder(spark, "work") as folder:
        sc.setLocalProperty(_TEMP_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_TEMP_FOLDER_KEY, previous_folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use for results that are reread in full."""
    if df.sparkSession.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY):
        return materialize(df)
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint a repartitioned DataFrame, preserving its partitioning for downstream steps.

    AQE is disabled for this step because adaptive plans don't propagate their output partitioning.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    previous_aqe_setting = spark.conf.get(_AQE_ENABLED_KEY)
    spark.conf.set(_AQE_ENABLED_KEY, "false")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(_AQE_ENABLED_KEY, previous_aqe_setting)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``folder`` (a scratch path by default) and read it back.

    Downstream steps then benefit from column pruning and accurate size estimates for join planning.
    """
    spark = df.sparkSession
    if folder is None:
        parent = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
        folder = (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(spark, "spill")
        )
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but enables partition pruning on a low-cardinality ``column``."""
    spark = df.sparkSession
    parent = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
    folder = (
        f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_path(spark, "spill")
    )
    write_partitioned(df, column, folder)
    return spark.read.schema(df.schema).parquet(folder)

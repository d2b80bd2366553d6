"""Archive processed documents and apply the retention policy."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.documents import build_archive_entries
from tallybook.provider import ARCHIVE_DAYS
from tallybook.schemas import ARCHIVE, TIME
from tallybook.sources.storage import exists, list_files
from tallybook.sources.table import Table


class Archive:
    """A directory containing a table of decoded ``documents`` and each run's original files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.documents = Table(spark, f"{path}/documents", ARCHIVE)

    def add(self, documents: DataFrame, label: str | None = None) -> None:
        """Append decoded documents, skipping any already archived with the same name and text."""
        self.documents.append_new(
            build_archive_entries(documents), ["file_name", "text_md5"], label
        )

    def originals(self, label: str = "") -> str:
        """Return the raw file directory for the run identified by ``label``."""
        return f"{self.path}/originals/{label}"

    def disposable(
        self, now: datetime, retention_days: int = ARCHIVE_DAYS
    ) -> DataFrame:
        """Return each ``path`` that is safe to delete once :func:`expire` has run.

        These are the superseded directories of ``documents`` and the expired originals. The age of
        a bundle or pack is measured from when it was written. The caller is responsible for
        deleting the paths, which frees storage and fully purges expired documents from the archive.
        """
        paths = superseded_paths(self.documents)
        if not exists(self.spark, self.originals()):
            return paths
        originals = list_files(self.spark, self.originals())
        expired = originals.filter(
            ~is_within_retention("modified_at", retention_days, now)
        )
        return paths.union(expired.select(F.concat(F.lit(self.originals()), "origin")))


def expire(
    files: Table,
    content_col: str,
    retention_days: int = ARCHIVE_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Remove rows from ``files`` that are more than ``retention_days`` whole days old.

    Only table parts containing both retained and expired files are rewritten, into one part per
    arrival date. Returns retained and expired file counts and ``content_col`` byte totals per
    arrival date. ``now`` defaults to the latest arrival time, so a gap in incoming mail does not
    expire anything.
    """
    snapshot = files.read()
    now = now or snapshot.select(F.max("received_at")).first()[0] or datetime.max
    is_retained = is_within_retention("received_at", retention_days, now)
    received_day = F.to_date("received_at")
    files.retain(is_retained, split_by=received_day)
    return (
        snapshot.select(
            "received_at",
            is_retained.alias("kept"),
            F.octet_length(content_col).alias("size"),
        )
        .groupBy(received_day.alias("received_day"))
        .agg(
            F.expr("count_if(kept) AS files_kept"),
            F.expr("count_if(NOT kept) AS files_expired"),
            F.expr("sum(if(kept, size, 0)) AS bytes_kept"),
            F.expr("sum(if(kept, 0, size)) AS bytes_expired"),
        )
    )


def superseded_paths(table: Table) -> DataFrame:
    """Return the ``path`` of each existing directory that ``table`` no longer references."""
    folders = [folder for folder in table.superseded() if exists(table.spark, folder)]
    return table.spark.createDataFrame(zip(folders), "path string")


def is_within_retention(
    timestamp_col: str, retention_days: int, now: datetime
) -> Column:
    """Return whether ``timestamp_col`` is at most ``retention_days`` whole days before ``now``."""
    return F.col(timestamp_col) > F.lit(
        (now - timedelta(days=retention_days + 1)).isoformat()
    ).cast(TIME)

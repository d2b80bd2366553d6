"""Replay stored data through the streaming jobs, for backfills and test runs."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.sources.drop_folder import (
    PACKS,
    NUM_SUB_FOLDERS,
    DropFolder,
    DeliveryLayout,
    sub_folder_name,
)
from tallybook.sources.scratch import temporary_folder
from tallybook.sources.storage import for_each_row, make_folder, move, task_path


@contextmanager
def dropped(files: DataFrame, packed: bool = False) -> Iterator[DropFolder]:
    """Yield a temporary drop folder populated from a DataFrame of raw files.

    Files are written individually regardless of their number, unless the shared storage can't
    record each file's arrival time.

    Args:
        packed: write the files in packs. For a large backfill, creating and deleting individual
            files costs more than loading them.
    """
    spark = files.sparkSession
    with temporary_folder(spark, "drop") as folder:
        drop = DropFolder(spark, folder)
        drop.deliver(
            files,
            DeliveryLayout.LOOSE if drop.is_mounted() else DeliveryLayout.BUNDLED,
            packed,
        )
        yield drop

        # Deleting the files sequentially would take longer than loading them, so delete the
        # sub-folders in parallel on the executors. Any leftovers are removed with the parent folder.
        _, root = task_path(spark, f"{folder}/{PACKS}" if packed else folder)

        def delete_sub_folder(index: int) -> None:
            shutil.rmtree(f"{root}/{sub_folder_name(index)}", ignore_errors=True)

        if drop.is_mounted():
            for_each_row(spark.range(NUM_SUB_FOLDERS), delete_sub_folder)


class ReplaySource:
    """A file stream source that replays a DataFrame in ``deliveries`` batches.

    Batches are ordered by ``order_by``, a numeric or time column; rows with equal values land in
    the same batch. ``folder`` must be new.
    """

    def __init__(self, rows: DataFrame, order_by: str, deliveries: int, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        self._delivered = 0

        percentiles = [(i + 1) / deliveries for i in range(deliveries)]
        bounds = rows.select(
            F.percentile_approx(order_by, percentiles, accuracy=100)
        ).scalar()
        batch_index = F.array_size(
            F.filter("bounds", lambda bound: bound < F.col(order_by))
        )
        (
            rows.withColumn("bounds", bounds)
            .withColumn(
                "delivery",
                F.least(F.coalesce(batch_index, F.lit(0)), F.lit(deliveries - 1)),
            )
            .drop("bounds")
            .write.partitionBy("delivery")
            .parquet(self._waiting)
        )
        make_folder(self._spark, self._arrived)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future batches."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._arrived)

    def deliver(self) -> None:
        """Move the next batch into the stream's input folder."""
        partition = f"delivery={self._delivered}"
        move(
            self._spark, f"{self._waiting}/{partition}", f"{self._arrived}/{partition}"
        )
        self._delivered += 1

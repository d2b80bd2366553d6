"""Start streaming queries and replay tables through them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybook.session import run_concurrently
from tallybook.sources.replay import ReplaySource
from tallybook.sources.scratch import short_lived, temporary_folder


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    Attributes:
        checkpoint: a checkpoint folder on shared storage, unique to the query.
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
            available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def to_parquet(
        self, df: DataFrame, folder: str, *partition_cols: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet folder. The file sink's log ensures exactly-once output."""
        writer = df.writeStream.format("parquet").option("path", folder)
        return self.start(writer.partitionBy(*partition_cols))

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and a label for idempotent writes.

        The label is unique across batches and streams, and stays the same when a micro-batch is
        replayed after a restart. Intermediate results are deleted after each batch.
        """

        def process_with_label(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with short_lived(batch.sparkSession):
                process_batch(batch, f"stream-{query_id}-{batch_id}")

        return self.start(df.writeStream.foreachBatch(process_with_label))

    def repeat(self, spark: SparkSession, job: Callable[[], None]) -> StreamingQuery:
        """Call ``job`` on every trigger. It must discover its input and track its own progress."""
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return self.for_each_batch(rate_stream, lambda *_: job())


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: tuple[DataFrame, str],
    deliveries: int = 2,
) -> None:
    """Replay tables through a streaming job in ``deliveries`` batches, restarting it for each.

    Args:
        start_query: takes one stream per table followed by a :class:`Schedule`, and starts the job.
        tables: pairs of a DataFrame and the column that determines its rows' arrival order.
    """
    spark = tables[0][0].sparkSession
    with temporary_folder(spark, "replay") as folder:
        sources = run_concurrently(
            spark,
            *(
                partial(ReplaySource, df, order_by, deliveries, f"{folder}/feed-{i}")
                for i, (df, order_by) in enumerate(tables)
            ),
        )
        schedule = Schedule(f"{folder}/progress")
        for _ in range(deliveries):
            for source in sources:
                source.deliver()
            start_query(
                *(source.stream() for source in sources), schedule
            ).awaitTermination()

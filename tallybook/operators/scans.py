"""Ordered scans (forward fill and running totals) that stay parallel on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.logic import zero_if_null
from tallybook.sources.scratch import checkpoint

# Maximum number of lines from one file that are processed as a single block.
BLOCK_LINES = 4096
# File names tend to share a prefix, which makes them slow to sort; a leading hash avoids that.
FILE_KEY = ["file_hash", "file_name"]
BLOCK_KEY = [*FILE_KEY, "block"]


def with_block(lines: DataFrame) -> DataFrame:
    """Add the ``BLOCK_KEY`` columns, splitting files into blocks of up to ``BLOCK_LINES`` lines."""
    return lines.selectExpr(
        "*", "xxhash64(file_name) AS file_hash", f"line_no div {BLOCK_LINES} AS block"
    )


def forward_fill(lines: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in ``columns`` with the nearest preceding non-null value in the same file.

    Each block is filled independently. Values carried over from earlier blocks come from a window
    over one summary row per block, which is only needed for files flagged ``many_blocks``.
    """
    preceding_blocks = (
        Window.partitionBy(FILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(BLOCK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_columns = [
        F.last(c, True).over(preceding_blocks).alias(f"{c}_above") for c in columns
    ]
    carryover = (
        lines.filter("many_blocks")
        .groupBy(BLOCK_KEY)
        .agg(
            *(
                F.expr(f"max_by({c}, if({c} IS NULL, NULL, line_no)) AS {c}")
                for c in columns
            )
        )
        .select(*BLOCK_KEY, *carryover_columns)
    )
    filled_columns = {
        c: F.coalesce(F.last(c, True).over(running_window), f"{c}_above")
        for c in columns
    }
    return (
        lines.join(carryover, BLOCK_KEY, "left")
        .withColumns(filled_columns)
        .select(lines.columns)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per key for each expression in ``totals``, treating nulls as zero.

    A window partitioned by the key alone would sort a hot key in one task. Instead, rows are
    range-partitioned evenly and summed within each partition. A key that spans several partitions
    is offset by its sum over the preceding ones. Use ``F.lit(1)`` to get row numbers.
    """
    # Range boundaries are sampled, so checkpoint to give both passes below the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumns(
            {"group": F.struct(*keys), "range_no": F.spark_partition_id(), **totals}
        )
    )
    range_key = ["group", "range_no"]
    preceding_ranges = (
        Window.partitionBy("group")
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier one, so there is at most one offset row
    # per partition.
    offsets = (
        partitioned.groupBy(range_key)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *range_key,
            F.count("*").over(preceding_ranges).alias("earlier_ranges"),
            *(
                F.sum(name).over(preceding_ranges).alias(f"{name}_before")
                for name in totals
            ),
        )
        .filter("earlier_ranges > 0")
    )
    running_window = (
        Window.partitionBy(range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), range_key, "left").select(
        *df.columns,
        *(
            (
                zero_if_null(F.sum(name).over(running_window))
                + zero_if_null(f"{name}_before")
            ).alias(name)
            for name in totals
        ),
    )

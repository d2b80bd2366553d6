"""Join helpers for skewed keys and for matching a small batch against a large table."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits on the ranges per key in a filter, and on the key intervals collected to build them.
_MAX_RANGES = 16
_MAX_KEY_INTERVALS = 4096


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` grouped or joined on those keys.

    Adaptive query execution splits a skewed partition only when both sides of the join come
    directly from a shuffle. ``lookup_df`` is already partitioned by the join keys and would not be
    shuffled, so its first key is wrapped in a no-op expression that hides this partitioning from
    the planner. A small ``lookup_df`` is still broadcast as usual.
    """
    return df.join(
        lookup_df.withColumn(keys[0], F.greatest(keys[0], keys[0])), list(keys), how
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``table`` whose keys occur in ``batch``.

    Use this before aggregating a large table: if the batch is small enough to broadcast, the table
    is scanned without being shuffled.
    """
    return lookup_join(table, batch.select(*keys).distinct(), *keys, how="left_semi")


def in_key_range(batch: DataFrame, *keys: str) -> Column:
    """Build a predicate for rows that might share one of ``keys`` with a materialized ``batch``.

    Ids increase over time, so Parquet statistics let this predicate skip most of a large table. It
    excludes the largest gaps between the batch's keys, so a few old keys add little scan cost.
    """
    stack_args = ", ".join(f"'{key}', bigint({key})" for key in keys)
    key_values = batch.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (name, value)"
    ).dropna()
    for bucket_bits in (16, 28, 40, 56):
        bucket_bounds = key_values.groupBy(
            "name", F.shiftright("value", bucket_bits)
        ).agg(F.min("value").alias("low"), F.max("value").alias("high"))
        if len(buckets := bucket_bounds.take(_MAX_KEY_INTERVALS)) < _MAX_KEY_INTERVALS:
            break

    predicates = [F.lit(False)]
    for key in keys:
        if intervals := sorted(
            (row.low, row.high) for row in buckets if row.name == key
        ):
            indices_by_gap = sorted(
                range(1, len(intervals)),
                key=lambda i: intervals[i - 1][1] - intervals[i][0],
            )
            split_points = [
                0,
                *sorted(indices_by_gap[: _MAX_RANGES - 1]),
                len(intervals),
            ]
            predicates += (
                F.col(key).between(intervals[a][0], intervals[b - 1][1])
                for a, b in pairwise(split_points)
            )
    return reduce(or_, predicates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

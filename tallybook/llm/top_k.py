"""Exact top-k search by inner product, with term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks. Each shard-block pair is processed
in one task, which builds an inverted index with a posting list per term (vector component). For
each query term, the weighted postings are accumulated into a dense score array. A partial sort
selects the shard's top ``k``, and Spark merges the results across shards. Nothing is broadcast or
collected, so both inputs can be of any size.

Rows with a null id or vector are dropped, and duplicate ids keep only the greatest vector. Shorter
or empty vectors are treated as zero-padded. Ties are broken by the smaller id. Scores wrap around
on 64-bit overflow. If either input is empty, the result is empty.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.rows import lengths_to_offsets, find_run_starts
from tallybook.sources.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
# Keep the score array small enough to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 16


def quantise(vector: Column | str, scale: float = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), quantised)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``vector``, an array of integers. A candidate with the same
    id as the query is excluded.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(-(-candidates.count() // shard_rows), parallelism)
    num_blocks = max(-(-queries.count() // block_queries), 1)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return df.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("shard", "block")

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            replicate_and_group(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.col("vector").cast("array<long>")).alias("vector"))
        .dropna()
    )


def _iter_postings(
    vectors: pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with the row indices and weights of its nonzero entries."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = pc.list_flatten(vectors).to_numpy()
    nonzero_idx = np.flatnonzero(weights)
    rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_idx]
    terms = nonzero_idx - lengths_to_offsets(lengths)[rows]
    order = np.argsort(terms, kind="stable")
    for postings in np.split(order, find_run_starts(terms[order]))[1:]:
        yield int(terms[postings[0]]), rows[postings], weights[nonzero_idx[postings]]


def _build_inverted_index(
    vectors: pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray | None, np.ndarray]]:
    """Build a shard's posting lists, storing long ones as dense arrays without row indices."""
    index = {}
    for term, rows, weights in _iter_postings(vectors):
        if 4 * len(rows) > len(vectors):
            dense_weights = np.zeros(len(vectors), np.int64)
            dense_weights[rows] = weights
            rows, weights = None, dense_weights
        index[term] = rows, weights
    return index


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        index = _build_inverted_index(shard["vector"])
        ids = shard["vec_id"].to_numpy()
        batch_size = max(_SCORES_PER_BATCH // len(shard), 1)
        for queries in (
            block.slice(start, batch_size) for start in range(0, len(block), batch_size)
        ):
            scores = np.zeros((len(queries), len(shard)), np.int64)
            for term, query_rows, query_weights in _iter_postings(queries["vector"]):
                if term in index:
                    rows, weights = index[term]
                    score_idx = query_rows if rows is None else np.ix_(query_rows, rows)
                    scores[score_idx] += query_weights[:, None] * weights
            # Select k + 1 candidates, since one may be the query itself.
            query_idx, hit_idx = _select_top_k(scores, min(k + 1, len(shard)))
            hits = np.stack(
                [
                    queries["vec_id"].to_numpy()[query_idx],
                    ids[hit_idx],
                    scores[query_idx, hit_idx],
                ]
            )
            results.append(hits[:, hits[0] != hits[1]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )

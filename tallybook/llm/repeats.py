"""Deduplicate exact substrings across documents using suffix arrays.

A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs in a document
with a smaller id. Windows never cross documents and are matched against the original input. Steps:

1. ``anchors`` extracts candidate segments, so that identical windows land in the same shard.
2. Identical segments are deduplicated to their earliest document; later copies are removed in full.
3. ``induced_sort`` sorts each shard's suffixes. Adjacent suffixes with a long enough common prefix
   start with the same window, which is kept only in the earliest document.
4. The duplicate spans are merged and removed from the documents.

The texts are shuffled only once, into checkpointed blocks. Anchors and spans are then
co-partitioned with those blocks.

Null text is treated as empty, and long texts are not truncated. Rows that share an id are not
deduplicated against each other, and each produces its own output row. Null ids sort last. Empty
input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.anchors import (
    MIN_WINDOW,
    assign_blocks,
    find_shared_anchors,
    extract_shared_segments,
)
from tallybook.llm.induced_sort import MAX_PREFIX, iter_suffixes_descending
from tallybook.llm.rows import lengths_to_offsets, row_key, find_run_starts
from tallybook.llm.workspace import Workspace
from tallybook.operators.joins import lookup_join
from tallybook.session import temporary_settings
from tallybook.sources.scratch import (
    checkpoint_shuffled,
    new_scratch_path,
    short_lived,
    materialize,
    temporary_folder,
)
from tallybook.sources.storage import task_path

# Each step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class SuffixSearchConfig:
    """Search settings. Only ``min_bytes``, the minimum duplicate length, affects the result.

    A task's queues and arrays spill to ``spill_folder``, which defaults to a directory under
    ``spark.checkpoint.dir`` if that is a mounted path. If neither is available, they stay in
    memory, bounded by ``max_shard_bytes``.
    """

    min_bytes: int = 50
    block_bytes: int = 2 << 20
    shard_bytes: int = 4 << 20
    max_shard_bytes: int = 32 << 20  # larger shards are repartitioned by window hash
    memory_bytes: int = 16 << 20  # memory limit per queue or array in a task
    spill_folder: str | None = None

    def __post_init__(self) -> None:
        if not MIN_WINDOW <= self.min_bytes <= MAX_PREFIX:
            raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_PREFIX}")


def remove_repeats(
    documents: DataFrame, config: SuffixSearchConfig = SuffixSearchConfig()
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the sorted maximal ``removed`` byte spans, and the ``kept``
    bytes. A span may start or end mid-character; use ``make_valid_utf8`` to convert ``kept`` to
    valid text.
    """
    texts = documents.select(
        row_key(),
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        F.coalesce("text", F.lit("")).cast("binary").alias("content"),
    )
    num_blocks = _parts(
        texts, F.length("content") + F.lit(config.min_bytes), config.block_bytes
    )
    with temporary_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = checkpoint_shuffled(
            assign_blocks(texts, num_blocks).sortWithinPartitions("block")
        )
        spans = assign_blocks(
            _find_spans_to_remove(texts, num_blocks, config), num_blocks
        )
    # The outer lambda reads the text from the row once, instead of once per span.
    kept_expr = """transform(array(content), whole -> binary(array_join(zip_with(
        array_prepend(removed.end, 0), array_append(removed.start, length(whole)),
        (start, stop) -> string(substring(whole, start + 1, stop - start))), '')))[0]"""
    return (
        lookup_join(texts, spans, "key", "block")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(content)) AS n_bytes",
            "removed",
            f"{kept_expr} AS kept",
        )
    )


def _find_spans_to_remove(
    texts: DataFrame, num_blocks: int, config: SuffixSearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    window_size = config.min_bytes
    with short_lived(spark), temporary_folder(spark, "queues") as queue_dir:
        file_system, path = task_path(spark, queue_dir)
        local_path = path if isinstance(file_system, LocalFileSystem) else None
        workspace = Workspace(config.spill_folder or local_path, config.memory_bytes)
        with temporary_folder(spark, "anchors") as anchor_dir:
            anchors = materialize(
                find_shared_anchors(texts, window_size, num_blocks),
                f"{anchor_dir}/lists",
            )
            segments = materialize(
                extract_shared_segments(texts, anchors, window_size, num_blocks)
            )
        spans = _merge_spans(_find_repeated_spans(segments, config, workspace))
        return materialize(spans, new_scratch_path(spark, "repeats"))


def _parts(df: DataFrame, size_col, partition_bytes: int) -> int:
    """Return the partition count for a target size of ``partition_bytes``, at least one per core."""
    total_bytes = df.agg(F.sum(size_col)).first()[0] or 0
    return max(
        -(-total_bytes // partition_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _find_repeated_spans(
    segments: DataFrame,
    config: SuffixSearchConfig,
    workspace: Workspace,
    may_split: bool = True,
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for runs of windows also found at a lower ``rank``."""
    digest = F.unhex(F.sha2("piece", 256))
    distinct_segments = materialize(
        segments.groupBy("home", "piece")
        .agg(F.min("rank").alias("first"))
        .withColumns({"digest": digest, "number": F.monotonically_increasing_id()})
    )
    segment_spans = materialize(
        _find_segment_spans(distinct_segments, config, workspace, may_split)
    )
    locations = segments.withColumns(
        {"digest": digest, "size": F.length("piece")}
    ).drop("piece")
    occurrences = lookup_join(
        locations,
        distinct_segments.select("digest", "first", "number"),
        "digest",
        how="inner",
    )
    occurrences = materialize(
        occurrences.selectExpr(
            "key", "offset", "number", "size", "rank > first AS late"
        )
    )
    full_matches = occurrences.filter("late").selectExpr(
        "key", "offset AS start", "offset + size AS end"
    )
    partial_matches = occurrences.filter("NOT late").join(segment_spans, "number")
    return full_matches.union(
        partial_matches.selectExpr("key", "offset + start", "offset + end")
    )


def _find_segment_spans(
    distinct_segments: DataFrame,
    config: SuffixSearchConfig,
    workspace: Workspace,
    may_split: bool,
) -> DataFrame:
    """Return the duplicate spans within each distinct segment, keyed by ``number``."""
    window_size = config.min_bytes
    # Terminate segments with a byte UTF-8 never uses, so runs of equal bytes can't cross segments.
    terminated = F.concat("piece", F.lit(b"\xff"))
    num_shards = _parts(distinct_segments, F.length(terminated), config.shard_bytes)
    distinct_segments = distinct_segments.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(num_shards)).cast("int")
    )
    size_aggs = F.sum(F.length(terminated)).alias("bytes"), F.count("*").alias("rows")
    shard_sizes = materialize(distinct_segments.groupBy("shard").agg(*size_aggs))
    needs_split = F.lit(may_split) & (F.col("bytes") > config.max_shard_bytes)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, window_size, workspace)

    spans = (
        distinct_segments.join(shard_sizes.filter(~needs_split), "shard")
        .select("shard", "bytes", "rows", "number", "first", terminated.alias("piece"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "number long, start long, end long")
    )
    if shard_sizes.filter(needs_split).isEmpty():
        return spans
    # Many distinct segments share an anchor, causing skew. Split them into individual windows,
    # which can be partitioned by their own hash.
    windows = (
        distinct_segments.join(shard_sizes.filter(needs_split), "shard", "left_semi")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("piece") - window_size))
        )
        .withColumn("piece", F.expr(f"substring(piece, offset + 1, {window_size})"))
        .selectExpr(
            "number AS key",
            "first AS rank",
            "offset",
            "xxhash64(piece) AS home",
            "piece",
        )
    )
    return spans.union(
        _find_repeated_spans(windows, config, workspace, may_split=False)
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window_size: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    text, segments = _store_shard(batches, workspace)
    # Suffixes that start with the same window are adjacent in sort order and share a group id.
    group_ids = workspace.array(len(text), np.min_scalar_type(len(text)))
    num_groups = 0
    for suffix_positions, lcp in iter_suffixes_descending(text, window_size, workspace):
        batch_group_ids = num_groups + np.cumsum(lcp < window_size)
        group_ids[suffix_positions], num_groups = batch_group_ids, int(
            batch_group_ids[-1]
        )

    def iter_windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and segment indices of all windows that fit within a segment."""
        for chunk_start in range(0, len(text), workspace.chunk):
            positions = np.arange(
                chunk_start, min(chunk_start + workspace.chunk, len(text))
            )
            segment_idx = np.searchsorted(segments["stop"], positions, "right")
            in_bounds = positions + window_size < segments["stop"][segment_idx]
            yield positions[in_bounds], segment_idx[in_bounds]

    min_ranks = workspace.array(num_groups + 1, np.int64)
    min_ranks[:] = _MAX_RANK
    for positions, segment_idx in iter_windows():
        np.minimum.at(min_ranks, group_ids[positions], segments["first"][segment_idx])
    for positions, segment_idx in iter_windows():
        is_duplicate = min_ranks[group_ids[positions]] < segments["first"][segment_idx]
        positions, segment_idx = positions[is_duplicate], segment_idx[is_duplicate]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        start = positions[run_starts] - segments["start"][segment_idx[run_starts]]
        end = start + np.diff(run_starts, append=len(positions)) + window_size - 1
        yield pa.record_batch(
            {
                "number": segments["number"][segment_idx[run_starts]],
                "start": start,
                "end": end,
            }
        )


def _store_shard(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the concatenated segments and their ``number``, ``first``, ``start`` and ``stop``."""
    first_batch = next(batches)
    text = workspace.array(first_batch["bytes"][0].as_py(), np.uint8)
    columns = ["number", "first", "start", "stop"]
    segments = {
        name: workspace.array(first_batch["rows"][0].as_py(), np.int64)
        for name in columns
    }
    row_offset = byte_offset = 0
    for batch in chain([first_batch], batches):
        bounds = byte_offset + lengths_to_offsets(
            pc.binary_length(batch["piece"]).to_numpy()
        )
        text[byte_offset : bounds[-1]] = np.frombuffer(
            b"".join(batch["piece"].to_pylist()), np.uint8
        )
        new_values = batch["number"], batch["first"], bounds[:-1], bounds[1:]
        for name, values in zip(columns, new_values):
            segments[name][row_offset : row_offset + len(batch)] = values
        row_offset = row_offset + len(batch)
        byte_offset = bounds[-1]
    return text, segments


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.expr("struct(int(min(start)) AS start, int(max(end)) AS end)")
    return (
        spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(span.alias("span"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )

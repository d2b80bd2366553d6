"""Split a corpus into segments so that all copies of a byte window share a partition key.

A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and about a dozen
consecutive windows share one. Each block of documents emits an eight-byte posting per anchor, and
the postings are aggregated to find anchors that occur in multiple documents. A shared anchor's
partition key (``home``) is the text region of its first posting, so a copied passage is co-located
with its original in long segments. Text without shared anchors can't be a duplicate and is not
shuffled. A hash collision only causes some text to be shuffled unnecessarily.

Anchors are deduplicated within each block, so frequent passages don't create hot keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import lengths_to_offsets, find_run_starts

MIN_WINDOW = 8
_REGION_BYTES = 256
_MAX_PIECE_WINDOWS = 1024
_WINDOWS_PER_BATCH = 1 << 15
_BLOCKS_PER_TASK = 4
# There is about one anchor per 12 bytes, so a bucket can hold the postings of this many blocks.
_BLOCKS_PER_BUCKET = 8
# A posting packs a 48-bit anchor, the region within the block, and a "multiple documents" flag bit.
_ANCHOR_SHIFT = 16
_NUM_REGIONS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing a document and anchor, as offsets in a block's concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def assign_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column by hashing ``key``, and repartition by block."""
    block = F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    return _repartition_by_block(df.withColumn("block", block), num_blocks)


def find_shared_anchors(
    texts_df: DataFrame, window_size: int, num_blocks: int
) -> DataFrame:
    """Return arrays of shared ``anchors`` and their ``homes`` for :func:`assign_blocks` output."""
    num_buckets = -(-num_blocks // _BLOCKS_PER_BUCKET)

    def emit_postings(block: pa.Table) -> pa.Table:
        runs = _find_anchor_runs(
            block.sort_by("key")["content"].to_pylist(), window_size
        )
        order = np.argsort(runs.anchor)
        starts = find_run_starts(runs.anchor[order])
        first = np.minimum.reduceat(order, starts)
        last = np.maximum.reduceat(order, starts)
        region = runs.start[first] // _REGION_BYTES % _NUM_REGIONS
        anchors = runs.anchor[first]
        is_shared = runs.row[first] != runs.row[last]
        postings = anchors << _ANCHOR_SHIFT | region << 1 | is_shared
        table = _collect_lists_by_group(
            "bucket", anchors % num_buckets, reports=postings
        )
        return table.append_column(
            "block", pa.repeat(block["block"][0].as_py(), len(table))
        )

    def resolve_shared_anchors(bucket: pa.Table) -> pa.Table:
        postings = pc.list_flatten(bucket["reports"]).to_numpy()
        block_ids = (
            bucket["block"].take(pc.list_parent_indices(bucket["reports"])).to_numpy()
        )
        order = np.argsort(postings)
        postings = postings[order]
        block_ids = block_ids[order]
        starts = find_run_starts(postings >> _ANCHOR_SHIFT)
        counts = np.diff(starts, append=len(postings))
        partition_keys = np.minimum.reduceat(
            block_ids * _NUM_REGIONS + (postings >> 1) % _NUM_REGIONS, starts
        )
        is_shared = np.repeat(counts > 1, counts) | (postings & 1 == 1)
        anchors = postings[is_shared] >> _ANCHOR_SHIFT
        partition_keys = np.repeat(partition_keys, counts)[is_shared]
        return _collect_lists_by_group(
            "block", block_ids[is_shared], anchors=anchors, homes=partition_keys
        )

    return (
        texts_df.select("key", "content", "block")
        .groupBy("block")
        .applyInArrow(emit_postings, "bucket long, reports array<long>, block long")
        .groupBy("bucket")
        .applyInArrow(
            resolve_shared_anchors, "block long, anchors array<long>, homes array<long>"
        )
    )


def extract_shared_segments(
    texts_df: DataFrame, anchors_df: DataFrame, window_size: int, num_blocks: int
) -> DataFrame:
    """Extract the windows matched by :func:`find_shared_anchors`, each in exactly one segment.

    Returns each segment (``piece``), its ``offset`` and ``home``, and its text's ``key`` and
    ``rank``.
    """

    def extract_segments(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        contents = block["content"].to_pylist()
        runs = _find_anchor_runs(contents, window_size)
        anchor_idx = pc.index_in(
            runs.anchor, pc.list_flatten(shared_anchors["anchors"])
        )
        partition_keys = (
            pc.list_flatten(shared_anchors["homes"])
            .take(anchor_idx)
            .fill_null(-1)
            .to_numpy()
        )
        first_idx = np.union1d(
            find_run_starts(partition_keys), find_run_starts(runs.row)
        )
        last_idx = np.append(first_idx, len(partition_keys))[1:] - 1
        doc_offsets = lengths_to_offsets([len(content) for content in contents])[
            runs.row[first_idx]
        ]
        starts = runs.start[first_idx] - doc_offsets
        stops = runs.stop[last_idx] - doc_offsets
        merged_runs = np.column_stack(
            [runs.row[first_idx], partition_keys[first_idx], starts, stops]
        )

        rows, segments = [], []
        for row, partition_key, start, stop in merged_runs[
            partition_keys[first_idx] >= 0
        ].tolist():
            for offset in range(start, stop, _MAX_PIECE_WINDOWS):
                end = min(offset + _MAX_PIECE_WINDOWS, stop) + window_size - 1
                rows.append((row, offset, partition_key))
                segments.append(contents[row][offset:end])
        rows, offsets, partition_keys = np.array(rows, np.int64).reshape(-1, 3).T
        doc_columns = block.select(["key", "rank"]).take(rows).columns
        columns = [
            *doc_columns,
            offsets,
            partition_keys,
            pa.array(segments, pa.binary()),
        ]
        return pa.table(columns, ["key", "rank", "offset", "home", "piece"])

    return (
        texts_df.select("key", "rank", "content", "block")
        .groupBy("block")
        .cogroup(_repartition_by_block(anchors_df, num_blocks).groupBy("block"))
        .applyInArrow(
            extract_segments,
            "key string, rank long, offset long, home long, piece binary",
        )
    )


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Co-partition texts and related data by ``block`` to avoid reshuffling the texts."""
    num_partitions = max(
        -(-num_blocks // _BLOCKS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_partitions, "block"
    )


def _collect_lists_by_group(
    group_column: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per group, collecting each column's values into a list."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(group_ids[order])
    offsets = np.append(starts, len(order))
    lists = {
        name: pa.ListArray.from_arrays(offsets, columns[name][order])
        for name in columns
    }
    return pa.table({group_column: group_ids[order][starts], **lists})


def _find_anchor_runs(contents: list[bytes], window_size: int) -> _AnchorRuns:
    doc_offsets = lengths_to_offsets([len(content) for content in contents])
    data = memoryview(b"".join([*contents, bytes(window_size - 1)]))
    starts = [doc_offsets[:0]]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, doc_offsets[-1], _WINDOWS_PER_BATCH):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
        )
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        first_doc, end_doc = np.searchsorted(
            doc_offsets, [batch_start, batch_start + len(minimizers)]
        )
        is_run_start[doc_offsets[first_doc:end_doc] - batch_start] = True
        starts.append(batch_start + np.flatnonzero(is_run_start))
        anchors.append(minimizers[starts[-1] - batch_start])

    start = np.concatenate(starts)
    row = np.repeat(
        np.arange(len(contents)), np.diff(np.searchsorted(start, doc_offsets))
    )
    stop = np.minimum(
        np.append(start, doc_offsets[-1])[1:], doc_offsets[row + 1] - window_size + 1
    )
    anchor = _mix_hash(np.concatenate(anchors)).view(np.int64) >> _ANCHOR_SHIFT
    return _AnchorRuns(*(values[start < stop] for values in (row, start, stop, anchor)))


def _compute_minimizers(data: memoryview, window_size: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is just over half the window size."""
    kgram_size = max(window_size * 9 // 16, MIN_WINDOW)
    word_hashes = _mix_hash(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    hashes = np.zeros(len(data) - kgram_size + 1, np.uint64)
    for offset in [*range(0, kgram_size - 8, 8), kgram_size - 8]:
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    num_kgrams = window_size - kgram_size + 1
    while covered < num_kgrams:
        step = min(covered, num_kgrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)

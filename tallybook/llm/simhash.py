"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``r``, their distances
to any reference fingerprint (a *pivot*) differ by at most ``r``. Each fingerprint gets a vector of
pivot distances. A pair is pruned if its vectors differ by more than ``r`` at any pivot, and exact
Hamming distances are computed only for the remaining candidates.

Pivot distances cluster around 32, which makes them a poor partition key. Fingerprints are therefore
first grouped into *buckets*: if the bits are split into ``r + 1`` blocks, a near-duplicate pair
matches on at least one block. Oversized buckets are split recursively on the bits that vary within
them, until every bucket is within the size limit. No step introduces false negatives.

Null or empty text has fingerprint zero and is matched like any other; long texts are not truncated.
Identical rows are treated as duplicates. Null ids sort last within a group. Empty input produces an
empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import to_keyed_rows, row_key, make_text_udf
from tallybook.operators.components import connected_components
from tallybook.operators.joins import lookup_join, union_all
from tallybook.sources.scratch import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. The first two define a near duplicate; the rest only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    max_cell: int = 2048  # maximum distinct fingerprints in one bucket's pivot table

    def __post_init__(self) -> None:
        if self.max_cell < 2**self.max_distance:
            raise ValueError("max_cell must be at least 2 ** max_distance")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id)."""
    return _assign_groups(documents, config).select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the smallest id."""
    canonical_keys = (
        _assign_groups(documents, config)
        .filter("key = keeper.key")
        .select("key")
        .distinct()
    )
    distinct_rows = to_keyed_rows(documents).dropDuplicates(["key"])
    return distinct_rows.join(materialize(canonical_keys), "key", "left_semi").select(
        "row.*"
    )


def compute_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Text is tokenized on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. Text shorter than a shingle is hashed as one shingle.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return make_text_udf("long", lambda: hash_batch)(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def _assign_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and canonical record (``keeper``)."""
    fingerprint_col = compute_fingerprint("text", config.shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = materialize(documents.select(row_key(), "doc_id", fingerprint_col))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("oldest"))
    )

    components = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), config)
    )
    members = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = members.groupBy("component").agg(F.min("oldest").alias("keeper"))
    groups = lookup_join(members, canonical_docs, "component").select(
        "fingerprint", "keeper"
    )
    return lookup_join(hashed_docs, groups, "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    Each edge joins two distinct ``fingerprint`` values. A bucket emits fewer edges than it has
    members, regardless of how many pairs match.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        2**64, size=config.pivots, dtype=np.uint64
    )
    max_distance = config.max_distance

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.uint64)]
            for bucket in batch["members"]:
                members = bucket.values.to_numpy().view(np.uint64)
                edges.append(_link_bucket_members(members, pivots, max_distance))
            yield pa.record_batch(
                list(np.hstack(edges).view(np.int64)), ["fingerprint", "other"]
            )

    return _build_candidate_buckets(fingerprints, config).mapInArrow(
        build_edges, "fingerprint long, other long"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build buckets of at most ``max_cell`` ``members`` so every near-duplicate pair shares one.

    A bucket contains all fingerprints for which ``fingerprint & mask`` equals its ``value``.
    """
    bucket_cols = ["mask", "value"]
    num_blocks = config.max_distance + 1
    pending = fingerprints.withColumn(
        "masks", _extend_masks(F.lit(0), F.lit(-1), num_blocks)
    )
    bucket_dfs = []
    while True:
        members = pending.select("fingerprint", F.explode("masks").alias("mask"))
        members = members.withColumn("value", F.expr("fingerprint & mask"))
        if bucket_dfs:
            members = materialize(members.distinct())
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
        oversized_buckets = materialize(
            members.groupBy(bucket_cols)
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(F.col("size") > config.max_cell)
            .select(
                *bucket_cols,
                _extend_masks(F.col("mask"), F.col("varying"), num_blocks).alias(
                    "masks"
                ),
            )
        )
        bucket_dfs.append(
            members.join(oversized_buckets, bucket_cols, "left_anti")
            .groupBy(bucket_cols)
            .agg(F.collect_list("fingerprint").alias("members"))
            .filter("size(members) > 1")
            .select("members")
        )
        if oversized_buckets.isEmpty():
            return union_all(bucket_dfs)
        pending = members.join(oversized_buckets, bucket_cols)


def _extend_masks(mask: Column, free_bits: Column, num_blocks: int) -> Column:
    """Split ``free_bits`` round-robin into blocks and return ``mask | block`` for each block."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    available_bits = F.filter(bits, lambda bit: bit.bitwiseAND(free_bits) != 0)

    def extend_mask(block: int) -> Column:
        block_bits = F.filter(available_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, mask.cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(extend_mask, range(num_blocks)))


def _link_bucket_members(
    members: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from each non-root member to its component's root."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ members).view(np.int8)
    order = np.argsort(pivot_distances[0], kind="stable")
    members = members[order]
    pivot_distances = pivot_distances.take(order, axis=1)
    # After sorting by distance to the first pivot, a member's matches all precede its band end.
    band_end = np.searchsorted(
        pivot_distances[0], pivot_distances[0] + max_distance, "right"
    )

    roots = np.arange(len(members))
    for start in range(0, len(members), _ROWS_PER_BATCH):
        stop = min(start + _ROWS_PER_BATCH, len(members))
        deltas = (
            pivot_distances[:, start:stop, None]
            - pivot_distances[:, None, start : band_end[stop - 1]]
        )
        candidates = start + np.array(
            np.nonzero(np.abs(deltas).max(axis=0) <= max_distance)
        )
        distances = np.bitwise_count(members[candidates[0]] ^ members[candidates[1]])
        _union_pairs(roots, candidates[:, distances <= max_distance])
    return np.stack([members, members[roots]])[:, members != members[roots]]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Run vectorized union-find in place; ``roots`` maps each member to its set's lowest index."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]

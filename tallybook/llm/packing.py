"""Batch token sequences by length, using bucket bounds that minimise padding.

Texts are tokenised, terminated with an end-of-text token and split into sequences of at most
``max_tokens``. Each sequence is padded to the upper bound of its bucket. Dynamic programming over
the length histogram finds the bounds that minimise padding, and each bucket is then split into
batches that fill a token budget.

Every token is assigned exactly once, regardless of text length. A null or empty text produces only
the end-of-text token. Duplicate rows and null ids are preserved, and ties between bounds are broken
in favour of the lower ones. An empty table returns an empty result.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.rows import lengths_to_offsets, row_key, make_text_udf, clean_text
from tallybook.operators.scans import with_running_totals
from tallybook.sources.scratch import materialize

# Pre-tokenisation pattern for byte-level BPE. Whitespace matches are capped in length, since a
# million consecutive spaces would overflow the regex engine's stack. The alternatives without a
# lookahead are grouped so that the engine tries them in one step.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,4096}(?!\S)|\s"

# Approximate number of batches built together in one window partition.
BATCHES_PER_RUN = 8


class Tokenizer:
    """A byte-level BPE tokeniser. The vocabulary file is only needed on the driver."""

    def __init__(self, path: str | None = None) -> None:
        """Read a ``.tiktoken`` rank file, by default ``byte_bpe_50k`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(self._ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end_of_text).newbyteorder("<")

    def tokens(self, text: Column) -> Column:
        """Return the token ids of ``text``, followed by the end-of-text token."""

        def to_list_array(encoded: list[np.ndarray]) -> pa.Array:
            offsets = lengths_to_offsets([len(ids) for ids in encoded])
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(encoded).astype(np.int32)
            )

        return F.array_append(
            self._encoded(text, "array<int>", to_list_array), self.end_of_text
        )

    def length(self, text: Column) -> Column:
        """Return the length of :meth:`tokens` without serialising the ids back to Spark."""
        return (
            self._encoded(text, "long", lambda encoded: pa.array(map(len, encoded))) + 1
        )

    def sequences(self, text: Column, size: int) -> Column:
        """Split :meth:`tokens` into chunks of at most ``size`` tokens.

        Each chunk is serialised as ``id_type`` bytes to reduce shuffle size.
        """

        def chunk(ids: np.ndarray) -> list[bytes]:
            ids = np.append(ids, self.end_of_text).astype(self.id_type)
            return [
                ids[start : start + size].tobytes()
                for start in range(0, len(ids), size)
            ]

        return self._encoded(
            text, "array<binary>", lambda encoded: pa.array(map(chunk, encoded))
        )

    def _encoded(self, text: Column, return_type: str, convert) -> Column:
        def make_encoder():
            encode = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            ).encode_to_numpy
            return lambda texts: convert(
                [encode(content) for content in texts.to_pylist()]
            )

        return make_text_udf(return_type, make_encoder)(text)


@dataclass(frozen=True)
class BatchConfig:
    """Limits on sequence length, bucket count and batch size."""

    max_tokens: int = (
        2048  # maximum sequence length, which also bounds the histogram's row count
    )
    buckets: int = 16
    token_budget: int = 65_536  # maximum tokens per batch, including padding

    def __post_init__(self) -> None:
        if not (0 < self.max_tokens <= self.token_budget and self.buckets > 0):
            raise ValueError(
                "a batch must have room for one sequence, in at least one bucket"
            )


def plan_batches(
    documents_df: DataFrame, tokenizer: Tokenizer, config: BatchConfig = BatchConfig()
) -> DataFrame:
    """Assign each sequence to a batch and slot without shuffling any text.

    Returns ``doc_id``, the sequence's ``token_start`` and ``n_tokens`` in that document, its
    ``bucket`` and ``padded_length``, and its ``batch_id`` and ``slot``. Only the last batch of a
    bucket can be partially filled. The plan is independent of the input partitioning.
    """
    size = config.max_tokens
    sequences_df = (
        materialize(
            documents_df.select(
                row_key(), "doc_id", tokenizer.length(clean_text()).alias("length")
            )
        )
        .selectExpr(
            "*", f"explode(sequence(0, int(length) - 1, {size})) AS token_start"
        )
        .withColumn("n_tokens", F.expr(f"int(least(length - token_start, {size}))"))
    )
    return _plan_sequences(
        sequences_df.drop("length"), _LengthBuckets(sequences_df, config)
    ).drop("key")


def build_padded_batches(
    documents_df: DataFrame, tokenizer: Tokenizer, config: BatchConfig = BatchConfig()
) -> DataFrame:
    """Build one row per planned batch, with its ``batch_id``, ``bucket`` and ``input_ids``.

    ``input_ids`` is a matrix with one row per slot, padded with the end-of-text token. ``doc_ids``,
    ``lengths`` and ``token_starts`` describe its rows. Each text is tokenised once, and its ids are
    shuffled once.
    """
    size = config.max_tokens
    chunks = F.posexplode(tokenizer.sequences(clean_text(), size)).alias("run", "ids")
    sequences_df = materialize(
        documents_df.select(row_key(), "doc_id", chunks).selectExpr(
            "key",
            "doc_id",
            f"run * {size} AS token_start",
            f"int(length(ids) div {tokenizer.id_type.itemsize}) AS n_tokens",
            # Tie-breaker for sequences from duplicate rows. Stable once materialised.
            "monotonically_increasing_id() AS sequence_id",
            "ids",
        )
    )
    slot_struct = F.struct("slot", "doc_id", "token_start", "n_tokens", "ids")
    return (
        _assign_to_batches(sequences_df, _LengthBuckets(sequences_df, config))
        .groupBy("first_batch", "batch_id", "bucket", "padded_length")
        .agg(F.sort_array(F.collect_list(slot_struct)).alias("slots"))
        .select(
            "batch_id",
            F.col("slots.doc_id").alias("doc_ids"),
            F.col("slots.n_tokens").alias("lengths"),
            _make_padding_udf(tokenizer)("slots.ids", "padded_length").alias(
                "input_ids"
            ),
            "bucket",
            F.col("slots.token_start").alias("token_starts"),
        )
    )


def explode_batch_slots(batches_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_padded_batches` into one row per slot.

    The rows match those of :func:`plan_batches`, with an additional ``input_ids`` column.
    """
    # Batches are never empty, so an outer explode is safe. An inner explode adds an emptiness check
    # that runs the padding UDF twice, which takes a second Python worker per core, and those
    # workers stay in executor memory.
    slots_df = batches_df.select(
        "*", F.posexplode_outer("input_ids").alias("slot", "ids")
    )
    return slots_df.selectExpr(
        "doc_ids[slot] AS doc_id",
        "token_starts[slot] AS token_start",
        "lengths[slot] AS n_tokens",
        "bucket",
        "size(ids) AS padded_length",
        "batch_id",
        "slot",
        "ids AS input_ids",
    )


def compute_bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return the upper bounds that minimise padding, using at most ``buckets`` buckets."""
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))
    # cost[b, n] is the minimum padded token count for the n shortest lengths in b buckets.
    # splits[b, n] is how many of those lengths fall below the last bucket in that solution.
    cost = np.full((buckets + 1, len(lengths) + 1), 1 << 62)
    cost[0, 0] = 0
    splits = np.zeros_like(cost)
    for end, bound in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + bound * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], splits[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    bounds, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = splits[bucket, end]
    return bounds[::-1]


def _make_padding_udf(tokenizer: Tokenizer):
    """Create a UDF that pads a batch's :meth:`Tokenizer.sequences` into a matrix of given width."""
    id_type = tokenizer.id_type
    end_of_text = tokenizer.end_of_text

    def pad_batches(
        arrow_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for all_sequences, lengths in arrow_batches:
            for sequences, length in zip(all_sequences, lengths.to_pylist()):
                matrix = np.full((len(sequences), length), end_of_text, np.int32)
                for row, sequence in zip(matrix, sequences.as_py()):
                    ids = np.frombuffer(sequence, id_type)
                    row[: len(ids)] = ids
                rows = pa.ListArray.from_arrays(
                    lengths_to_offsets([length] * len(matrix)), matrix.ravel()
                )
                yield pa.ListArray.from_arrays([0, len(rows)], rows)

    return F.arrow_udf(pad_batches, "array<array<int>>")


class _LengthBuckets:
    """Optimal length buckets for a set of sequences.

    Every attribute except ``index`` is a lookup on the ``bucket`` column.
    """

    def __init__(self, sequences_df: DataFrame, config: BatchConfig) -> None:
        histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
        bounds = compute_bucket_bounds(histogram, config.buckets) or [config.max_tokens]

        capacities = [config.token_budget // bound for bound in bounds]
        bucket_sizes = np.zeros(len(bounds), np.int64)
        np.add.at(
            bucket_sizes,
            np.searchsorted(bounds, list(histogram)),
            list(histogram.values()),
        )
        batch_counts = (-(-bucket_sizes // capacities)).tolist()

        self.index = F.size(
            F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
        )
        self.bound, self.capacity, self.batches, self.first_batch = (
            F.lit(values)[F.col("bucket")]
            for values in (
                bounds,
                capacities,
                batch_counts,
                [0, *accumulate(batch_counts)],
            )
        )

    def place(self, first_batch: Column, number: Column) -> dict[str, Column]:
        """Return the batch assignment columns for a sequence.

        ``number`` is its 1-based row number, counted from the start of ``first_batch``.
        """
        return {
            "padded_length": self.bound,
            "batch_id": first_batch + F.call_function("div", number - 1, self.capacity),
            "slot": ((number - 1) % self.capacity).cast("int"),
        }


def _get_sort_keys() -> list[Column | str]:
    """Return the sort keys. The hash mixes sources and spreads duplicate texts across batches."""
    return [F.xxhash64("key", "token_start"), "key", "token_start"]


def _plan_sequences(
    sequences_df: DataFrame, buckets: _LengthBuckets, *tie_breakers: str
) -> DataFrame:
    """Assign sequences to batches and slots by ``n_tokens``, ``token_start`` and ``key``."""
    numbered_df = with_running_totals(
        sequences_df.withColumn("bucket", buckets.index),
        ["bucket"],
        [*_get_sort_keys(), *tie_breakers],
        {"number": F.lit(1)},
    )
    return numbered_df.withColumns(
        buckets.place(buckets.first_batch, F.col("number"))
    ).drop("number")


def _assign_to_batches(sequences_df: DataFrame, buckets: _LengthBuckets) -> DataFrame:
    """Assign batches and slots, partitioning by ``first_batch`` into groups of whole batches.

    Joining the plan to the token ids would shuffle them a second time. Instead, each bucket is
    split into hash ranges (``stretch``), and the plan only supplies where the first batch of a
    range ends and its last batch begins. These two batches may span other ranges, so each gets its
    own window partition.
    """
    num_ranges = F.ceil(buckets.batches / BATCHES_PER_RUN)
    range_id = F.shiftright(F.shiftright(_get_sort_keys()[0], 32) * num_ranges, 32)
    sequences_df = sequences_df.withColumn("bucket", buckets.index).withColumn(
        "stretch", range_id
    )
    sort_key = F.struct(*_get_sort_keys(), "sequence_id")
    boundary_key = F.struct(F.negative("batch_id"), sort_key.alias("turn"), "batch_id")
    boundaries_df = (
        _plan_sequences(sequences_df.drop("ids"), buckets, "sequence_id")
        .groupBy("bucket", "stretch")
        .agg(F.max(boundary_key).alias("head"), F.min(boundary_key).alias("tail"))
    )
    first_batch = (
        F.when(sort_key <= F.col("head.turn"), F.col("head.batch_id"))
        .when(sort_key >= F.col("tail.turn"), F.col("tail.batch_id"))
        .otherwise(F.col("head.batch_id") + 1)
    )
    window = Window.partitionBy("first_batch").orderBy(*_get_sort_keys(), "sequence_id")
    return (
        sequences_df.join(F.broadcast(boundaries_df), ["bucket", "stretch"])
        .select(*sequences_df.columns, first_batch.alias("first_batch"))
        .withColumn("number", F.row_number().over(window))
        .withColumns(buckets.place(F.col("first_batch"), F.col("number")))
    )

"""Test length bucketing against brute force and batching with round-trip checks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

import corpus_pipeline
from tallybook.llm import packing, queries
from tallybook.llm.packing import (
    BatchConfig,
    Tokenizer,
    compute_bucket_bounds,
    build_padded_batches,
    plan_batches,
)
from tallybook.llm.rows import clean_text
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import final_plan, values

SMALL_BATCHING = BatchConfig(max_tokens=256, buckets=3, token_budget=600)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.mark.parametrize("buckets", [1, 2, 4, 12])
def test_bucket_bounds_minimise_padding(buckets):
    rng = Random(buckets)
    for _ in range(20):
        histogram = {
            length: rng.choice([1, 1, 50]) for length in rng.sample(range(1, 40), 9)
        }

        def sum_padded_lengths(bounds, histogram=histogram):
            return sum(
                n * min(b for b in bounds if b >= length)
                for length, n in histogram.items()
            )

        candidates = combinations(histogram, min(buckets, 9) - 1)
        bounds = compute_bucket_bounds(histogram, buckets)
        assert len(bounds) <= buckets
        assert sum_padded_lengths(bounds) == min(
            sum_padded_lengths([*candidate, max(histogram)]) for candidate in candidates
        )
    assert compute_bucket_bounds({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_edge_case_batches_contain_every_token_exactly_once(spark, tokenizer):
    rows = [
        *make_edge_case_rows("🙂 <|endoftext|>"),
        *((n, generate_text(n, n * 3)) for n in range(40)),
    ]
    docs_df = documents(spark, rows)
    tokens = docs_df.select("doc_id", tokenizer.tokens(clean_text())).collect()
    assert all(ids.index(tokenizer.end_of_text) == len(ids) - 1 for _, ids in tokens)

    sequence_counts = Counter()
    for batch in build_padded_batches(docs_df, tokenizer, SMALL_BATCHING).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        assert sum(map(len, batch.input_ids)) <= SMALL_BATCHING.token_budget
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            sequence_counts[doc_id, *ids[:length]] += 1
    assert sequence_counts == Counter(
        (doc_id, *ids[i : i + 256])
        for doc_id, ids in tokens
        for i in range(0, len(ids), 256)
    )
    assert plan_batches(documents(spark, []), tokenizer).collect() == []


def test_query_and_pack_stage_match_batch_plan(spark, tokenizer, tmp_path):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows("🙂 kalo"),
            *((n, generate_text(n, n * 3)) for n in range(40)),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    batch_plan = values(plan_batches(docs_df, tokenizer))
    max_tokens = BatchConfig.max_tokens
    expected = Counter(
        (doc_id, offset, *ids[offset : offset + max_tokens])
        for doc_id, ids in docs_df.select(
            "doc_id", tokenizer.tokens(clean_text())
        ).collect()
        for offset in range(0, len(ids), max_tokens)
    )

    for packed_rows in (
        queries.length_bucket_batches(spark, str(tmp_path)).collect(),
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect(),
    ):
        assert expected == Counter(
            (row.doc_id, row.token_start, *row.input_ids[: row.n_tokens])
            for row in packed_rows
        )
        assert Counter(row[:-1] for row in packed_rows) == Counter(batch_plan)
        pad_tokens = {
            token for row in packed_rows for token in row.input_ids[row.n_tokens :]
        }
        assert pad_tokens == {tokenizer.end_of_text}


def test_tokenizer_handles_very_long_single_character_runs(spark, tokenizer):
    docs_df = documents(spark, [(1, " " * 1_100_000 + "x"), (2, "a" * 1_100_000)])
    lengths_df = docs_df.select("doc_id", tokenizer.length(clean_text()))
    assert values(lengths_df) == [(1, 1_100_001), (2, 1_100_000 // 4 + 1)]


def test_batch_plan_is_independent_of_partitioning(spark, tokenizer):
    rows = [(n, generate_text(n % 7, n % 30)) for n in range(200)]
    single_partition_df, multi_partition_df = (
        plan_batches(documents(spark, rows, num_partitions), tokenizer, SMALL_BATCHING)
        for num_partitions in (1, 5)
    )
    assert values(single_partition_df) == values(multi_partition_df)


def test_only_last_batch_per_bucket_may_be_partial(spark, medium_data):
    rows = queries.length_bucket_batches(spark, medium_data).collect()
    sizes = Counter((row.batch_id, row.padded_length) for row in rows)
    assert sorted(batch_id for batch_id, _ in sizes) == list(range(len(sizes)))
    assert len({(row.batch_id, row.slot) for row in rows}) == len(rows)
    for (batch_id, length), size in sizes.items():
        assert (
            size == BatchConfig.token_budget // length
            or (batch_id + 1, length) not in sizes
        )
    assert sum(row.padded_length for row in rows) < 1.1 * sum(
        row.n_tokens for row in rows
    )


@pytest.mark.parametrize("batches_per_run", [0.25, 3, 1000])
def test_assigns_token_ids_to_planned_slots_in_one_shuffle(
    spark, tokenizer, monkeypatch, batches_per_run
):
    monkeypatch.setattr(packing, "BATCHES_PER_RUN", batches_per_run)
    rows = [(n, generate_text(n, n % 90)) for n in range(300)] + [
        (None, generate_text(1, 40))
    ] * 50
    docs_df = documents(spark, rows)
    batches_df = build_padded_batches(docs_df, tokenizer, SMALL_BATCHING)
    assert (
        final_plan(batches_df).split("BroadcastHashJoin [bucket")[0].count("Exchange")
        == 1
    )
    slots_df = packing.explode_batch_slots(batches_df).drop("input_ids")
    assert values(slots_df) == values(plan_batches(docs_df, tokenizer, SMALL_BATCHING))


def test_padding_uses_single_python_udf_evaluation(spark, tokenizer):
    docs_df = documents(spark, [(1, generate_text(1, 400)), (2, ""), (3, None)])
    slots_df = packing.explode_batch_slots(
        build_padded_batches(docs_df, tokenizer, SMALL_BATCHING)
    )
    assert final_plan(slots_df).count("ArrowEvalPython") == 1
    assert values(slots_df.drop("input_ids")) == values(
        plan_batches(docs_df, tokenizer, SMALL_BATCHING)
    )

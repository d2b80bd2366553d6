"""Test exact substring deduplication and suffix sorting against brute force."""

import hashlib
import os
import re
import tracemalloc
from random import Random

import numpy as np
import pytest

from tallybook.llm import queries
from tallybook.llm.induced_sort import iter_suffixes_descending
from tallybook.llm.repeats import SuffixSearchConfig, remove_repeats
from tallybook.llm.workspace import Workspace
from tallybook.session import temporary_settings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import multiset, values


def remove_repeats_reference(rows, min_bytes):
    """Yield the ID, byte length, removed spans and retained bytes of each row, by brute force."""
    rows = [
        (doc_id, 2**63 if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in rows
    ]
    min_ranks = {}
    for _, rank, content in sorted(rows, key=lambda row: -row[1]):
        min_ranks |= {
            content[i : i + min_bytes]: rank
            for i in range(len(content) - min_bytes + 1)
        }
    for doc_id, rank, content in rows:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - min_bytes + 1):
            if min_ranks[content[i : i + min_bytes]] < rank:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(content), spans, bytes(
            b for b, removed in zip(content, removal_mask) if not removed
        )


def assert_matches_reference(spark, rows, config):
    actual = remove_repeats(documents(spark, rows), config).collect()
    actual = [
        (doc_id, size, tuple(spans), bytes(retained))
        for doc_id, size, spans, retained in actual
    ]
    assert multiset(actual) == multiset(
        remove_repeats_reference(rows, config.min_bytes)
    )


@pytest.mark.parametrize("memory_bytes", [512, 16_384, 1 << 20])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    rng = Random(memory_bytes)
    for _ in range(40):
        text = bytes(
            rng.choices(
                rng.choice([b"a", b"ab", b"abcde", b"\0\xff"]), k=rng.randint(1, 300)
            )
        )
        text = rng.choice([text, text[:7] * 30 + text[:9], text * 2])
        workspace = Workspace(str(tmp_path), memory_bytes)
        batches = iter_suffixes_descending(np.frombuffer(text, np.uint8), 20, workspace)
        positions, lcp = (np.concatenate(chunks).tolist() for chunks in zip(*batches))
        assert positions == sorted(
            range(len(text)), key=lambda pos: text[pos:], reverse=True
        )
        prefixes = [b"", *(text[pos : pos + 20] for pos in positions)]
        assert lcp == [
            len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
        ]


def test_external_sort_peak_memory_is_under_half_the_suffix_array_size(tmp_path):
    text = np.frombuffer(generate_text(1, 50_000).encode(), np.uint8)
    expected = np.concatenate(
        [
            chunk
            for chunk, _ in iter_suffixes_descending(text, 50, Workspace(None, 1 << 24))
        ]
    )
    tracemalloc.start()
    offset = 0
    for positions, _ in iter_suffixes_descending(
        text, 50, Workspace(str(tmp_path), 1 << 18)
    ):
        assert (positions == expected[offset : offset + len(positions)]).all()
        offset += len(positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert offset == len(text)
    assert peak_bytes < expected.nbytes / 2
    assert list(tmp_path.iterdir()) == []


def test_query_matches_brute_force(spark, small_data):
    rows = values(queries.table(spark, small_data, "documents"), "doc_id", "text")
    assert values(queries.repeated_passages(spark, small_data)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in remove_repeats_reference(rows, 50)
    ]


def test_small_blocks_and_oversized_shards_do_not_affect_result(spark):
    rng = Random(7)
    rows = [
        (-n, "".join(rng.choices(["a", "é", "aaaaaaaaaaab"], k=60))) for n in range(40)
    ]
    config = SuffixSearchConfig(
        12, block_bytes=900, shard_bytes=2000, max_shard_bytes=1500, memory_bytes=4096
    )
    assert_matches_reference(spark, rows, config)


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 30)
    rows = [
        *make_edge_case_rows(passage),
        *[(1, passage[:25]), (2, passage[25:74]), (3, passage[:49]), (4, passage[:50])],
        *[(5, generate_text(2, 20) * 3), (6, "é" * 5000), (7, "è" + "é" * 3000 + "ê")],
    ]
    assert_matches_reference(spark, rows, SuffixSearchConfig())
    assert remove_repeats(documents(spark, [])).collect() == []


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_never_shuffles_content_or_digests_together_with_pieces(spark, writes):
    passage = generate_text(1, 30)
    rows = [(n, f"{generate_text(n, 20)} {passage}") for n in range(40)]
    rows += [
        (7, passage),
        (7, passage),
        (None, passage),
        (8, None),
        (None, None),
        (9, ""),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference(spark, rows, SuffixSearchConfig(block_bytes=400))
        step_dfs = [*writes.values(), remove_repeats(documents(spark, rows))]
        shuffles = [cols for df in step_dfs for cols in get_shuffle_columns(df)]
    assert any("piece" in cols for cols in shuffles)
    assert [
        cols for cols in shuffles if "content" in cols or cols >= {"digest", "piece"}
    ] == []
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

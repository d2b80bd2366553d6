"""Test SimHash near-duplicate grouping against brute force."""

from random import Random

import pytest
import xxhash

from tallybook.llm import queries
from tallybook.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import values


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É b c",
        "é b\x0bc",
        "a\u00a0b c d e",
        "x " * 70_000,
    ]
    texts += [
        f"{generate_text(seed % 3, 300)} {generate_text(seed, seed % 9)}"
        for seed in range(60)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = groups(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_near_duplicate(fingerprints[a], fingerprints[b])
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert values(queries.simhash_groups(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize("max_cell", [2048, 48])
def test_splitting_oversized_cells_preserves_connected_components(spark, max_cell):
    rng = Random(3)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(100):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 5])))
    cluster = [flip_bits(centre, rng.randint(2, 7)) for _ in range(300)]
    fingerprints = {
        fp - 2**63
        for fp in [*chain, *cluster, *(flip_bits(fp, 4) for fp in cluster[:50])]
    }

    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = values(
        find_spanning_edges(fingerprints_df, SimHashConfig(max_cell=max_cell))
    )
    reference_edges = [
        (a, b) for a in fingerprints for b in fingerprints if is_near_duplicate(a, b)
    ]
    assert groups(fingerprints, edges) == groups(fingerprints, reference_edges)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (None, generate_text(2, 50)),
        (901, generate_text(3, 50)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "key") == [
        (n, "key") for n in (900, 901, 901, 902, None)
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []

"""Test exact top-k search against reference SQL and brute force."""

from random import Random

import duckdb
import pyarrow as pa

from tallybook.llm import queries
from tallybook.llm.top_k import find_top_inner_products
from tests.llm.corpus import table
from tests.support import final_plan, values


def test_query_matches_reference_sql_on_edge_case_vectors(spark, tmp_path):
    rng = Random(4)
    vectors = {
        n: [rng.choice([-0.5, -0.001, 0, 0.25]) for _ in range(3)]
        for n in range(-60, 260)
    }
    vectors |= {
        50: None,
        100: [1, None],
        3: [float("nan")],
        4: [float("-inf")],
        150: [],
        5: [9],
    }
    schema = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    table(spark, schema, vectors.items()).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/*/*.parquet").create_view("embeddings")
        expected = connection.execute(queries.NEAREST_VECTORS_SQL).fetchall()
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert values(result_df) == sorted(expected)
    assert len(expected) == 5 * 5
    assert "Join" not in final_plan(result_df)


def test_sparse_vectors_match_brute_force_across_shards_and_blocks(spark):
    rng = Random(5)
    vectors = {
        n: rng.choices([0, -3, 2], [40, 1, 1], k=rng.randint(20, 60))
        for n in range(300)
    }
    rows = [*vectors.items(), (7, vectors[7]), (None, [9] * 60), (300, None)]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<int>").coalesce(
        2
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id < 30"), vectors_df, 4, 25, 8
    )

    def compute_top_k(query_id):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))[:4]
        return [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]

    assert values(result_df) == [
        hit for query_id in range(30) for hit in compute_top_k(query_id)
    ]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2]), (2, [3])], "vec_id long, vector array<int>"
    ).coalesce(1)
    assert values(find_top_inner_products(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    assert values(find_top_inner_products(vectors_df, vectors_df.limit(0), 5)) == []
    assert values(find_top_inner_products(vectors_df.limit(0), vectors_df, 5)) == []

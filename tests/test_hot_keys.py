"""Test skew-handling operators by forcing their large-data code paths on small inputs."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallybook.operators.components import connected_components
from tallybook.operators.joins import in_key_range, lookup_join
from tallybook.operators.routing import route_lines
from tallybook.operators.scans import BLOCK_LINES, with_running_totals
from tallybook.queries import get_all_queries
from tallybook.queries.snapshot import sales, table
from tallybook.reports.nearest_names import find_nearest_receipt_names
from tallybook.schemas import BIGINT, TEXT, schema_of
from tallybook.session import temporary_settings
from tests.support import final_plan, make_df, multiset, run_sql, values

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


def test_lookup_join_to_own_aggregate_splits_skewed_partition(spark, as_if_large):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in final_plan(lookup_join(skewed_df, counts_df, "key"))
    assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key", "left"))


def test_batch_key_range_is_pushed_down_to_scan(spark, small_data):
    batch_df = spark.range(5, 9).toDF("txn_id")
    df = table(spark, small_data, "payment_register").filter(
        in_key_range(batch_df, "txn_id")
    )
    plan = final_plan(df.select("txn_id"))
    assert "GreaterThanOrEqual(txn_id,5), LessThanOrEqual(txn_id,8)" in plan
    assert "ReadSchema: struct<txn_id:bigint>" in plan


def test_outlier_key_does_not_widen_batch_key_range(spark, small_data):
    batch_df = spark.range(5, 6).union(spark.range(10**6, 10**6 + 9)).toDF("txn_id")
    df = table(spark, small_data, "payment_register").filter(
        in_key_range(batch_df, "txn_id")
    )
    assert (
        "Or(And(GreaterThanOrEqual(txn_id,5),LessThanOrEqual(txn_id,5)),"
        in final_plan(df)
    )
    assert (
        spark.range(2 * 10**6)
        .toDF("txn_id")
        .filter(in_key_range(batch_df, "txn_id"))
        .count()
        == 10
    )


def test_lines_of_one_large_file_are_spread_across_partitions(spark, as_if_large):
    total = 40 * BLOCK_LINES
    lines_df = spark.range(total).selectExpr(
        "'year' AS file_name", "id AS line_no", "'REF' AS line"
    )
    partition_sizes = values(
        route_lines(lines_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == total
    assert max(partition_sizes) < total / 3


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    rng = random.Random(3)
    group_sizes = {"a": 3, "hot": 500, None: 200, "z": 1}
    amounts = {
        key: rng.choices([None, -5, 7], k=size) for key, size in group_sizes.items()
    }
    amounts["hot"][:200] = [None] * 200
    rows = [
        {"key": key, "at": index, "amount": amount}
        for key in amounts
        for index, amount in enumerate(amounts[key])
    ]
    rng.shuffle(rows)
    result_df = with_running_totals(
        make_df(spark, schema_of(key=TEXT, at=BIGINT, amount=BIGINT), rows),
        ["key"],
        ["at"],
        {"number": F.lit(1), "total": F.col("amount")},
    )
    assert multiset(result_df.drop("amount").collect()) == multiset(
        (key, index, index + 1, total)
        for key in amounts
        for index, total in enumerate(
            accumulate(amount or 0 for amount in amounts[key])
        )
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    chain = random.Random(5).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*zip(chain, chain[1:]), *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )

    components = {}
    for node, component in values(labels_df):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_name_mismatch_report_uses_at_most_ten_shuffles(spark, as_if_large, small_data):
    plan = final_plan(get_all_queries()["fiscal_name_mismatch"](spark, small_data))
    assert len(re.findall(r"- Exchange ", plan)) <= 10


@pytest.mark.parametrize("snapshot", ["medium_data", "odd_data"])
def test_finds_nearest_name_in_large_groups(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    _, expected = run_sql(data_dir, "uncoded_name_match")
    result_df = find_nearest_receipt_names(sales(spark, data_dir), few_names=2)
    assert multiset(result_df.collect()) == multiset(expected)


@pytest.mark.parametrize(
    "name",
    [
        "fiscal_line_pairing",
        "fiscal_name_fingerprints",
        "fiscal_name_mismatch",
        "fiscal_name_sync_audit",
        "receipt_bill_differences",
        "stream_fiscal_name_check",
        "uncoded_name_match",
    ],
)
def test_shared_pools_do_not_change_results(spark, monkeypatch, odd_data, name):
    monkeypatch.setattr("tallybook.operators.sales.MAX_ORDINARY_NOTICES", 2)
    assert set(values(sales(spark, odd_data).order_pools(), "shared")) == {True, False}
    _, expected = run_sql(odd_data, name)
    assert multiset(get_all_queries()[name](spark, odd_data).collect()) == multiset(
        expected
    )

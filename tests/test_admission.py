"""Tests for pre-load validation of files and rows, compared against a sequential load."""

import random

import pytest

from tallybook.operators.admission import Batch, validate_files, validate_until_failure
from tallybook.operators.contests import find_rejected_files
from tallybook.schemas import BIGINT, INT, LINE_LOCATION, TEXT, schema_of
from tests.support import make_files_df, final_plan, make_df, values

KEY_SCHEMA = schema_of(txn_id=BIGINT, order_id=BIGINT)


def make_claims_df(spark, keys_by_file):
    rows = (
        {"file_name": name, "space": key % 2, "key": key // 2}
        for name, keys in keys_by_file.items()
        for key in keys
    )
    return make_df(spark, schema_of(file_name=TEXT, space=INT, key=BIGINT), rows)


def find_rejected_sequentially(keys_by_file):
    claimed_keys, rejected_files = set(), []
    for name, keys in sorted(keys_by_file.items()):
        if claimed_keys & keys:
            rejected_files.append(name)
        else:
            claimed_keys |= keys
    return rejected_files


def make_batch(spark, files, stored):
    rows = (
        {
            "file_name": name,
            "line_no": line_no,
            **dict(zip([*KEY_SCHEMA.names, "fault"], row)),
        }
        for name, file_rows in files.items()
        for line_no, row in enumerate(file_rows)
    )
    return Batch(
        "register",
        make_df(spark, schema_of(LINE_LOCATION, KEY_SCHEMA, fault=TEXT), rows),
        make_df(
            spark, KEY_SCHEMA, (dict(zip(KEY_SCHEMA.names, row)) for row in stored)
        ),
        KEY_SCHEMA.names,
    )


def make_conflicting_claims():
    rng = random.Random(7)
    random_claims = {
        f"a{n:03d}": set(rng.sample(range(150), rng.randint(1, 4))) for n in range(90)
    }
    chained_claims = {f"b{n:03d}": {1000 + n, 1001 + n} for n in range(60)}
    duplicate_claims = {f"c{n:03d}": {2000} for n in range(40)}
    oversized_claims = {
        "a050x": set(range(100, 400)),
        "a051x": {399},
        "d": set(range(300, 999)),
    }
    return random_claims | chained_claims | duplicate_claims | oversized_claims


@pytest.mark.parametrize("claims_per_task", [10_000, 150])
def test_conflict_resolution_matches_sequential_load(spark, claims_per_task):
    keys_by_file = make_conflicting_claims()
    claims_df = make_claims_df(spark, keys_by_file)
    rejected_df = find_rejected_files(
        claims_df, ["file_name"], claims_df.count(), claims_per_task
    )
    assert values(rejected_df, "file_name") == find_rejected_sequentially(keys_by_file)


def test_rejected_file_does_not_reserve_keys(spark):
    files = {
        "a faulty": [(1, 1), (None, 2, "bad_value"), (3, None, "bad_order")],
        "b corrected": [(1, 1), (2, 2)],
        "c overlapping": [(9, 2), (3, 3)],
        "d after the overlap": [(3, 3)],
        "e doubled": [(4, 4), (4, 4), (50, 5)],
        "f known order": [(6, 60)],
        "g equal to a stored order": [(60, 50)],
    }
    results_df = validate_files(
        [make_batch(spark, files, stored=[(50, 60), (51, None)])]
    )
    results = values(results_df, "file_name", "outcome", "reason", "rows_loaded")
    assert [row[1:] for row in results] == [
        ("faulty", "bad_value", 0),
        ("loaded", None, 2),
        ("taken_key", "taken_key", 0),
        ("loaded", None, 1),
        ("repeated_key", "repeated_key", 0),
        ("known_key", "known_key", 0),
        ("loaded", None, 1),
    ]


def test_key_conflict_detection_reuses_exchange(spark, writes):
    files = {
        "a": [(1, None)],
        "b": [(2, None)],
        "c": [(1, 3)],
        "d": [(50, 4)],
        "e": [(50, 5)],
    }
    batch = make_batch(spark, files, stored=[(50, None), (50, None)]).prepared()
    writes.clear()
    results = values(validate_files([batch]), "file_name", "outcome")
    assert [
        row[1] for row in results
    ] == "loaded loaded taken_key known_key known_key".split()
    (conflicts_df,) = writes.values()
    assert "ReusedExchange" in final_plan(conflicts_df)


def test_files_can_be_prioritized_by_arrival_time(spark):
    batch = make_batch(spark, {"a": [(1, 1)], "b": [(1, 1)]}, stored=[])
    results_df = validate_files(
        [batch], arrivals=make_files_df(spark, {"b": "", "a": ""})
    )
    assert values(results_df, "file_name", "outcome") == [
        ("a", "taken_key"),
        ("b", "loaded"),
    ]


def test_resumed_load_skips_completed_files_and_stops_at_first_failure(spark):
    files = {
        "a": [(50, 1)],
        "b": [(1, 1)],
        "c": [(2, 1)],
        "d": [(3, 3)],
        "e": [(51, 9), (51, 9)],
    }
    results_df = validate_until_failure(
        [make_batch(spark, files, stored=[(50, None), (51, 9)])]
    )
    assert values(results_df, "file_name", "outcome", "reason") == [
        ("a", "done", None),
        ("b", "loaded", None),
        ("c", "failed", "taken_key"),
        ("d", "waiting", None),
        ("e", "done", None),
    ]

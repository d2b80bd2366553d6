"""Tests for both name matchers on one order with thousands of synthetic product names per side."""

import re
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import duckdb
import pytest

from tallybook import schemas
from tallybook.reports import learned_matcher, name_similarity, nearest_names
from tests.support import make_arrow_table, make_df, values

PRODUCT_TYPES = "🔧 valve;time relay;pressure sensor;level sensor;cabinet;power unit;meter;bracket;socket"
PRODUCT_DETAILS = (
    "24 V;220 V;IP65;brass;M20;assembled;0-10 bar;up to 150 C;DN 25;2 channels;type A"
)
SYLLABLES = "dro lun sem plo kri zor fya nizh tum gur vel shet".split()
LINES = schemas.schema_of(
    schemas.NOTICE_ITEMS, pool=schemas.BIGINT, shared=schemas.BOOLEAN, code=schemas.TEXT
)
NUM_NAMES = 2000


@pytest.fixture(scope="module")
def sides():
    """Return bill items (often reworded, rarely with a code) and receipt items (most with one)."""
    rng, bill_items, receipt_items = Random(8), [], []
    for item_id in range(NUM_NAMES):
        brand = f"{''.join(rng.choices(SYLLABLES, k=2)).title()}-{rng.randrange(1000)}"
        name = f"{rng.choice(PRODUCT_TYPES.split(';'))} {brand} {rng.choice(PRODUCT_DETAILS.split(';'))}"
        code = f"{rng.randrange(10_000, 50_000)} "
        variants = [name] * 12 + [
            f"{name} blue",
            f"  {code}{name} new",
            name.lower(),
            name[1:],
        ]
        item = {"item_id": item_id, "pool": 1, "shared": False, "qty": Decimal(1)}
        bill_items.append(
            {
                **item,
                "item_name": rng.choice(variants) if item_id > 2 else "?" * item_id,
            }
        )
        receipt_items.append({**item, "item_name": code * (rng.random() < 0.95) + name})
    return bill_items, receipt_items


def test_candidate_pruning_retains_nearest_names(spark, sides):
    bill_df, receipt_df = (make_df(spark, LINES, side) for side in sides)
    bill_names_df = bill_df.selectExpr(
        "pool", "shared", "qty", "trim(item_name) AS name"
    ).distinct()
    receipt_names_df = receipt_df.selectExpr(
        "pool", "shared", "qty", "item_id", "item_name AS fiscal_name"
    )
    pairs_df = nearest_names.candidate_pairs(bill_names_df, receipt_names_df)
    scored_pairs = pairs_df.selectExpr(
        "name", "levenshtein(name, fiscal_name)", "item_id", "may_win"
    ).collect()
    assert len(scored_pairs) < NUM_NAMES**2 / 10
    assert sum(row.may_win for row in scored_pairs) < NUM_NAMES**2 / 100

    with duckdb.connect() as connection:
        for view, side in zip(["billed", "receipted"], sides):
            connection.register(view, make_arrow_table(LINES, side))
        # DuckDB's levenshtein counts bytes, so replace the only multibyte character with ASCII.
        expected = connection.sql("""
            SELECT trim(b.item_name) AS name, min((
                levenshtein(replace(trim(b.item_name), '🔧', '~'), replace(r.item_name, '🔧', '~')),
                r.item_id))
            FROM billed b, receipted r GROUP BY name""").fetchall()
    assert {
        row.name: row[1:3] for row in sorted(scored_pairs)[::-1] if row.may_win
    } == dict(expected)


def test_candidate_pruning_retains_all_similar_names(spark, sides):
    def tokenize(name):
        return frozenset(
            re.findall(r"[\w🔧]+", re.sub(r"^\s*[0-9]+", "", name).lower())
        )

    common_tokens = tokenize(f"{PRODUCT_TYPES} {PRODUCT_DETAILS}")
    lexicon_df = spark.createDataFrame(
        [(w, w, 0.2) for w in common_tokens], ["word", "meaning", "weight"]
    )
    pairs_df = name_similarity.find_candidate_pairs(
        *(make_df(spark, LINES, side) for side in sides), lexicon_df, 0.4
    )
    scored_pairs = values(pairs_df, "item_name", "fiscal_name", "similarity")
    assert len(scored_pairs) < NUM_NAMES**2 / 50

    def sum_weights(tokens):
        return 10 * len(tokens) - 8 * len(tokens & common_tokens)

    bill_tokens, receipt_tokens = (
        {row["item_name"]: tokenize(row["item_name"]) for row in side} for side in sides
    )
    assert [(a, b) for a, b, similarity in scored_pairs if similarity >= 0.4] == sorted(
        (a, b)
        for a, tokens_a in bill_tokens.items()
        for b, tokens_b in receipt_tokens.items()
        if (overlap := tokens_a & tokens_b)
        and 5 * sum_weights(overlap) >= 2 * sum_weights(tokens_a | tokens_b)
    )


def test_small_orders_get_same_candidates_without_index(spark, monkeypatch):
    rng = Random(5)
    amounts = [None, Decimal(1), Decimal(2)]
    rows = [
        {
            "item_id": item_id,
            "pool": max(0, rng.randrange(-4, 8)),
            "shared": False,
            "item_name": " ".join(rng.sample(SYLLABLES[:6], rng.randint(0, 3))),
            "qty": rng.choice(amounts),
            "price": rng.choice(amounts),
            "code": rng.choice([None, "1", "01", "2"]),
        }
        for item_id in range(600)
    ]
    bill_df = make_df(spark, LINES, rows[:200] * 2)
    receipt_df = make_df(spark, LINES, rows[200:])
    entries = [
        ("dro", "lun", 0.3),
        ("lun", "lun", 0.3),
        ("sem", "sem", 0.0),
        ("plo", "kri", 0.5),
    ]
    lexicon_df = spark.createDataFrame(entries, ["word", "meaning", "weight"])
    index_spy = Mock(wraps=name_similarity.similar_names)
    monkeypatch.setattr(learned_matcher, "similar_names", index_spy)

    baseline = values(
        learned_matcher._build_candidate_features(bill_df, receipt_df, lexicon_df, 0.4)
    )
    assert len(baseline) > 1000
    index_spy.assert_not_called()
    for threshold, indexed_pools in [(200, {0}), (0, set(range(8)))]:
        monkeypatch.setattr(learned_matcher, "CROWDED_LINES", threshold)
        assert (
            values(
                learned_matcher._build_candidate_features(
                    bill_df, receipt_df, lexicon_df, 0.4
                )
            )
            == baseline
        )
        assert set(values(index_spy.call_args.args[0], "pool")) == indexed_pools

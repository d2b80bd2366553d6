"""Test estimates against exact counts, and models against brute force or held-out data."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import ceil, floor
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook import schemas
from tallybook.queries import accounts, receipts
from tallybook.queries.snapshot import sales, table
from tallybook.reports import estimates, learned_matcher, models
from tallybook.reports.name_similarity import MIN_SIMILARITY
from tests import odd_snapshot
from tests.support import make_df, values


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def payments(spark, data_dir):
    return table(spark, data_dir, "payment_register").collect()


def register(spark, *rows):
    defaults = {
        "client_id": "a #1",
        "currency": "RUB",
        "payment_type": "AC",
        "amount": Decimal(1),
    }
    records = ({"txn_id": txn_id, **defaults, **row} for txn_id, row in enumerate(rows))
    return make_df(spark, schemas.PAYMENTS, records)


def test_distinct_payers_are_within_five_percent(spark, data_dir, payments):
    payers = defaultdict(list)
    for row in payments:
        name, separator, _ = row.client_id.partition(" #")
        if separator and name.strip(" "):
            for period in (
                "all",
                f"{row.payment_ts:%Y-%m}" if row.payment_ts else "unknown",
            ):
                payers[period].append(name.strip(" ").lower())

    result = accounts.approx_distinct_payers(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(payers)
    for row in result:
        assert row.payments == len(payers[row.period])
        assert row.payers == pytest.approx(len(set(payers[row.period])), rel=0.05)


def test_quantiles_are_within_rank_tolerance(spark, data_dir, payments):
    amounts_by_method = defaultdict(list)
    for row in payments:
        if row.currency == "RUB" and row.amount is not None:
            method = (
                "unknown" if row.payment_type is None else row.payment_type.strip(" ")
            )
            amounts_by_method[method].append(row.amount)

    result = accounts.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.payment_type for row in result) == sorted(amounts_by_method)
    for row in result:
        amounts = sorted(amounts_by_method[row.payment_type])
        assert row.payments == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = floor((quantile - 0.005) * row.payments)
            max_rank = ceil((quantile + 0.005) * row.payments)
            assert row[name] in amounts[max(min_rank - 1, 0) : max_rank]


def test_quantiles_preserve_precision_of_large_amounts(spark):
    low = Decimal("-1234567890123456.78")
    high = Decimal("9999999999999999.99")
    payments_df = register(spark, *[{"amount": low}] * 7, *[{"amount": high}] * 3)
    assert values(estimates.estimate_amount_quantiles(payments_df)) == [
        ("AC", 10, low, high, high)
    ]


def test_finds_all_frequent_articles_with_counts_within_tolerance(spark, data_dir):
    names = values(table(spark, data_dir, "notice_items"), "item_name")
    counts = Counter(code[0] for name in names if (code := re.match("[0-9]+", name)))
    total = counts.total()

    result = accounts.approx_frequent_articles(spark, data_dir).collect()
    frequent_codes = {
        code for code, line_count in counts.items() if line_count >= 0.005 * total
    }
    assert {row.code for row in result} >= frequent_codes
    for row in result:
        assert row.coded_lines == total
        assert counts[row.code] >= 0.004 * total
        assert row.receipt_lines == pytest.approx(counts[row.code], abs=0.001 * total)


def test_finds_frequent_article_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(2_000_000).selectExpr(
        "string(if(id % 200 = 0, 0, id)) AS item_name"
    )
    [(code, line_count, total)] = values(estimates.estimate_frequent_articles(items_df))
    assert (code, total) == ("0", 2_000_000)
    assert line_count == pytest.approx(10_000, abs=0.001 * total)


def test_fit_recovers_tariff_only_with_multiple_distinct_amounts(spark):
    def payment(method, amount):
        net_amount = Decimal(amount) * Decimal("0.97") - 5
        return {
            "payment_type": method,
            "amount": Decimal(amount),
            "net_amount": net_amount,
        }

    rows = [
        payment("AC", 100),
        payment(" AC", 300),
        payment("AC", 900),
        payment("EW", 100),
        payment("EW", 100),
    ]
    assert values(models.fit_tariffs(register(spark, *rows))) == [
        ("AC", 3, pytest.approx(5), pytest.approx(0.03)),
        ("EW", 2, None, None),
    ]


def test_forecast_matches_numpy_least_squares(spark, data_dir, payments):
    revenue = defaultdict(Counter)
    for row in payments:
        if row.currency == "RUB" and None not in (
            row.amount,
            row.payment_ts,
            row.payment_type,
        ):
            revenue[row.payment_type.strip(" ")][row.payment_ts.toordinal()] += float(
                row.amount
            )
    first, last = (
        agg(day for days in revenue.values() for day in days) for agg in (min, max)
    )
    history = range(first, last + 1)
    horizon = range(last + 1, last + 15)

    def build_features(days):
        return np.array([[day - first, *np.eye(7)[day % 7]] for day in days])

    expected = {}
    for method, by_day in revenue.items():
        coefs, *_ = np.linalg.lstsq(
            build_features(history), [by_day[day] for day in history]
        )
        expected |= {
            (method, date.fromordinal(d)): y
            for d, y in zip(horizon, build_features(horizon) @ coefs)
        }
    result = values(accounts.takings_forecast(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        expected, rel=1e-9, abs=1e-6
    )


@pytest.mark.parametrize(("days", "rows"), [(1, 0), (13, 0), (14, 14)])
def test_forecast_requires_two_weeks_of_history(spark, days, rows):
    timestamps = [datetime(2024, 1, 1), datetime(2024, 1, days)]
    payments_df = register(spark, *({"payment_ts": ts} for ts in timestamps))
    assert len(models.forecast_revenue(payments_df).collect()) == rows


def test_refund_risks_fit_at_least_as_well_as_per_method_base_rate(
    spark, data_dir, payments
):
    dated_payments = {row.txn_id: row for row in payments if row.payment_ts}
    cutoff = max(row.payment_ts for row in dated_payments.values()) - timedelta(days=30)
    refunded_ids = set(values(table(spark, data_dir, "refund_register"), "txn_id"))

    scores = accounts.refund_risk_scores(spark, data_dir).collect()
    assert sorted(score[:3] for score in scores) == sorted(
        (txn, txn in refunded_ids, row.payment_ts <= cutoff)
        for txn, row in dated_payments.items()
    )
    risks_by_features = defaultdict(set)
    scores_by_method = defaultdict(list)
    for score in scores:
        assert 0 <= score.risk <= 1
        payment = dated_payments[score.txn_id]
        risks_by_features[payment.payment_type, payment.amount].add(score.risk)
        if score.in_training:
            scores_by_method[payment.payment_type].append(score)
    assert all(len(risks) == 1 for risks in risks_by_features.values())
    for group in scores_by_method.values():
        base_rate = mean(score.refunded for score in group)
        brier_score = mean((score.risk - score.refunded) ** 2 for score in group)
        assert brier_score <= base_rate * (1 - base_rate) + 1e-12


def test_refund_risk_training_excludes_recent_payments(spark):
    old = {"payment_ts": datetime(2024, 1, 1)}
    recent = {"payment_ts": datetime(2024, 1, 31)}
    refunds_df = make_df(
        spark, schemas.REFUNDS, [{"txn_id": 0}, {"txn_id": 4}, {"txn_id": 5}]
    )
    mixed_df = register(
        spark, *[old] * 4, recent, {**recent, "payment_type": None, "amount": None}
    )
    assert (
        values(models.estimate_refund_risks(mixed_df, refunds_df), "risk") == [0.25] * 6
    )
    assert values(
        models.estimate_refund_risks(register(spark, recent), refunds_df), "risk"
    ) == [None]


def test_name_matcher_finds_held_out_articles_without_codes(spark, medium_data):
    bill_lines, receipt_lines = learned_matcher.prepare_lines_for_matching(
        sales(spark, medium_data)
    )
    is_held_out = F.pmod(F.hash("order_id"), F.lit(4)) == 0
    matcher = learned_matcher.NameMatcher.fit(
        bill_lines.filter(~is_held_out), receipt_lines
    )

    receipt_keys = set(values(receipt_lines.selectExpr("pool", "bigint(code)")))
    uncoded_lines = bill_lines.filter(is_held_out & F.isnotnull("code")).withColumn(
        "item_name", F.regexp_replace("item_name", "^[0-9]+ ", "")
    )

    def score_matches(name_matcher):
        """Return the similarity for each line whose article is on the receipt, or 0 if missed."""
        return [
            (
                row.similarity
                if re.match(f"0*{int(row.code)}\\b", row.fiscal_name or "")
                else 0
            )
            for row in name_matcher.match(uncoded_lines, receipt_lines).collect()
            if (row.order_id, int(row.code)) in receipt_keys
        ]

    learned_scores = score_matches(matcher)
    assert len(learned_scores) > 1000
    assert mean(similarity > 0 for similarity in learned_scores) > 0.99

    # The word overlap baseline picks the same articles, but a strict threshold drops reworded ones.
    baseline_scores = score_matches(
        learned_matcher.NameMatcher(matcher.lexicon.limit(0), None)
    )
    assert (
        mean(s >= 0.8 for s in learned_scores)
        > mean(s >= 0.8 for s in baseline_scores) + 0.02
    )

    lexicon = {row.word: row for row in matcher.lexicon.collect()}
    assert lexicon["д\N{LATIN SMALL LETTER A}тчик"].meaning == "датчик"
    assert lexicon["под"].weight < 0.05 < lexicon["датчик"].weight


def test_name_matcher_agrees_with_brute_force_similarity_search(spark):
    rng = random.Random(11)
    names = [
        frozenset(rng.sample("abcdefghijklmn", rng.randint(1, 6))) for _ in range(120)
    ]
    schema = schemas.schema_of(
        schemas.NOTICE_ITEMS,
        pool=schemas.BIGINT,
        shared=schemas.BOOLEAN,
        code=schemas.TEXT,
    )
    rows = [
        {"item_id": item_id, "pool": 1, "shared": False, "item_name": " ".join(name)}
        for item_id, name in enumerate(names)
    ]
    bill_df = make_df(spark, schema, rows[:100])
    receipt_df = make_df(spark, schema, rows[100:])

    # Without training examples all words have equal weight, giving plain Jaccard similarity.
    matches_df = learned_matcher.NameMatcher.fit(bill_df, receipt_df).match(
        bill_df.withColumnRenamed("item_id", "number"), receipt_df
    )
    best_scores = [
        max(len(a & b) / len(a | b) for b in names[100:]) for a in names[:100]
    ]
    assert [
        similarity for _, similarity in values(matches_df, "number", "similarity")
    ] == [
        pytest.approx(score, abs=0.001) if score >= MIN_SIMILARITY else None
        for score in best_scores
    ]
    assert set(values(matches_df, "verdict", "probability")) == {
        ("untrained", None),
        ("no_similar_name", None),
    }


def test_name_matcher_returns_one_row_per_edge_case_line(spark, odd_data):
    matches = receipts.learned_name_matcher(spark, odd_data).collect()
    assert len({row[:6] for row in matches}) == len(matches) > 0
    assert all(
        "кран" in row.fiscal_name.lower() for row in matches if row.item_id is not None
    )


@pytest.mark.parametrize(
    "query",
    [
        accounts.approx_amount_quantiles,
        accounts.approx_distinct_payers,
        accounts.approx_frequent_articles,
        accounts.payer_groups,
        accounts.refund_risk_scores,
        accounts.registry_calendar,
        accounts.takings_forecast,
        receipts.learned_name_matcher,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    odd_snapshot.write_empty_snapshot(tmp_path)
    assert query(spark, str(tmp_path)).collect() == []

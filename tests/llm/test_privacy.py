"""Tests for PII detection and redaction. All names, addresses and numbers are fake."""

import hashlib
import math
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.privacy import (
    PrivacyPolicy,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import multiset, values

CARD_NUMBER = "4111 1111 1111 1111"


def baseline_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(match)[::-1])
        )
        return (
            14 <= len(get_digits(match)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(get_digits(m)) <= 15),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_entities_match_regex_baseline(spark, tmp_path):
    rng = Random(2)
    fragments = [
        *"a_@.+ -(é🙂",
        "b@c.d",
        "10.0.0",
        ".256",
        ".007",
        CARD_NUMBER,
        "+1 (555) 010-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)] + [
        "a@b.c_d@e.f",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = queries.personal_data_scan(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in baseline_spans(texts[row.doc_id] or "")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(
        any(row[f"n_{kind}"] for row in rows)
        for kind in ("email", "ip", "card", "phone")
    )


def test_generalises_or_removes_quasi_identifiers(spark):
    filler = generate_text(1, 12)
    texts = [
        "write to Marlow Zyxa at mz@mail.example",
        f"MZ@mail.example is Marlow Zyxa {filler} says Zyxa",
        "once only Quorn at q@mail.example",
        *(f"write to the market at {filler} is once only" for _ in range(40)),
        "Marlow",
    ]
    docs_df = documents(spark, enumerate(texts))
    policy = PrivacyPolicy(max_disclosure=0.85, context_words=5)

    total_words = sum(len(re.findall("[A-Za-z]+", text)) for text in texts)
    partial_disclosure = pytest.approx(1 + math.log(2 / 3) / math.log(total_words / 10))
    assert values(
        find_revealing_terms(docs_df, policy), "term", "replacement", "disclosure"
    ) == [
        ("marlow", "mar*", partial_disclosure),
        ("quorn", "[REMOVED]", 1),
        ("zyxa", "[REMOVED]", partial_disclosure),
    ]
    actual = values(find_personal_data(docs_df, policy))
    assert [text for _, text, _ in actual] == [
        "write to mar* [REMOVED] at [EMAIL]",
        f"[EMAIL] is mar* [REMOVED] {filler} says [REMOVED]",
        "once only [REMOVED] at [EMAIL]",
        *texts[3:],
    ]
    assert actual[0][2] == [
        ("generalised", 9, 15),
        ("removed", 16, 20),
        ("email", 24, 39),
    ]


def test_protects_entities_in_single_or_duplicated_documents(spark):
    texts = [
        "ask Quorn at q@mail.example",
        *[f"ask Marlow at {CARD_NUMBER}"] * 3,
        *["ask at the market"] * 40,
    ]
    assert values(
        find_personal_data(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == list(
        enumerate(["ask [REMOVED] at [EMAIL]", *["ask mar* at [CARD]"] * 3, *texts[4:]])
    )


def test_handles_edge_case_rows(spark):
    long_runs_row = (904, "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 @")
    docs_df = documents(
        spark, [*make_edge_case_rows(CARD_NUMBER), long_runs_row]
    ).withColumn("n_chars", F.length("text"))
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.dtypes == docs_df.dtypes
    assert multiset(
        values(sanitised_df, "doc_id", "text", "n_chars", "spans")
    ) == multiset(
        (doc_id, text, None if text is None else len(text), "spans")
        for doc_id, text in [*make_edge_case_rows("[CARD]"), long_runs_row]
    )
    assert sanitise(documents(spark, [])).collect() == []

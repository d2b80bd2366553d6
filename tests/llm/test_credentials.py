"""Tests for secret scanning. All credentials, users and hosts are fake."""

import hashlib
import re
from random import Random

from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.credentials import (
    find_credential_links,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import multiset, values

AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "q7Zr2Lx9Vb4Nw8Kc3Ty6Hm"


def baseline_spans(text):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assign_regex, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_high_confidence_secrets_match_regex_baseline(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "API_key",
        "\u017fecret",
        "'",
        " ",
        "=",
        ":",
        "abc",
        "0f" * 6,
        "🙂",
        AWS_ACCESS_KEY,
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)] + [
        "token=" + "a1" * 12,
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = queries.secret_scan(spark, str(tmp_path)).collect()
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
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(
        any(row[f"n_{kind}"] for row in rows) for kind in ("assign", "access", "hex")
    )


def test_weak_candidates_require_nearby_complementary_part_in_same_scope(spark):
    cases = {
        HIGH_ENTROPY_TOKEN: [],
        "user: alice host: db.example": [],
        f"{HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN[::-1]}": [],
        f"é {AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": [
            AWS_ACCESS_KEY,
            HIGH_ENTROPY_TOKEN,
        ],
        f"{AWS_ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
            AWS_ACCESS_KEY,
            HIGH_ENTROPY_TOKEN,
        ],
        f"{AWS_ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [AWS_ACCESS_KEY],
        f"{AWS_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}": [AWS_ACCESS_KEY],
        "[a]\nuser = alice\n[b]\npwd = x!y\nhost = db.example\n": ["x!y", "db.example"],
        "see pg://bob:hunter2@db.example:5432/shop": [
            "bob",
            "hunter2",
            "db.example:5432",
        ],
    }
    texts = list(cases)
    actual = find_secrets(documents(spark, enumerate(texts))).collect()
    assert {
        texts[i]: [texts[i][s.start : s.end] for s in spans] for i, spans, _ in actual
    } == cases


def test_link_count_is_linear_in_credential_parts_per_document(spark):
    text = f"{AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}{' ' * 190}" * 2000
    assert find_credential_links(documents(spark, [(1, text)])).count() == 2 * 2000 - 1


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(f"{AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}")
    docs_df = documents(spark, rows).withColumn("n_chars", F.length("text"))
    secrets_df = find_secrets(docs_df).selectExpr("doc_id", "size(spans)", "n_links")
    assert multiset(secrets_df.collect()) == multiset(
        (i, 2 * bool(t), int(bool(t))) for i, t in rows
    )

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert multiset(values(redacted_df, "doc_id", "text")) == multiset(
        make_edge_case_rows("[SECRET] [SECRET]")
    )
    assert redacted_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert find_secrets(documents(spark, [])).collect() == []

"""Secret scanning that links the components of a credential.

A usable credential pairs a *secret* with an access *identifier* or an *endpoint*. *Strong* matches
have a distinctive format and are always reported. *Weak* matches, such as high-entropy tokens or
hostnames, are common in ordinary text, so they are reported only when an interval join finds a
complementary component nearby in the same scope. A scope is a paragraph or a ``[section]`` of a
config file.

Each input row produces one output row, even if its id is null or duplicated. Null and empty texts
have no spans, long texts are scanned without truncation, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import (
    to_keyed_rows,
    row_key,
    make_text_udf,
    clean_text,
    with_text,
)
from tallybook.llm.spans import (
    SPAN_FIELDS,
    SPANS_SCHEMA,
    Detector,
    Span,
    detect_spans,
    replace,
)
from tallybook.operators.joins import lookup_join
from tallybook.sources.scratch import materialize

MAX_LINK_DISTANCE = 200
MIN_BITS_PER_CHARACTER = 3.5


def _has_high_entropy(match: regex.Match) -> bool:
    token = match[0]
    if not (regex.search("[0-9]", token) and regex.search("[A-Za-z]", token)):
        return False
    probabilities = [count / len(token) for count in Counter(token).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_BITS_PER_CHARACTER


def _make_assignment_detector(
    kind: str, name_pattern: str, value_pattern: str
) -> Detector:
    """Build a detector for the value in ``name = value`` or ``name: value``."""
    prefix = f"""(?:{name_pattern})["']? *[:=]"""
    return Detector(
        kind, rf"""(?i)(?<![a-z]){prefix} *["']?\K{value_pattern}""", f"(?i){prefix}"
    )


_ASSIGNMENT_PATTERN = (
    """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
STRONG_DETECTORS = [
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    Detector("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
]
WEAK_DETECTORS = [
    _make_assignment_detector(
        "account",
        "user(?:_?name)?|login|(?:client|account|app|key)_?s?id",
        r"[\w.@-]{2,}",
    ),
    Detector("account", r"://\K[^\s:/@]++(?=:[^\s/@]++@)", "://"),
    _make_assignment_detector(
        "passphrase", "pass(?:word|wd|phrase)?|pwd|pin", r"""[^\s"',;]{3,}"""
    ),
    Detector("passphrase", r"://[^\s:/@]++:\K[^\s/@]++(?=@)", "://"),
    Detector(
        "random",
        r"[\w+/-]{20,}={0,2}",
        r"[0-9][\w+/-]{9}|[\w+/-]{9}[0-9]",
        _has_high_entropy,
    ),
    Detector("endpoint", r"://(?:[^\s/@]++@)?\K[\w.-]*\w(?::[0-9]+)?", "://"),
    _make_assignment_detector(
        "endpoint", "host(?:name)?|server|endpoint", r"[\w.-]{3,}+(?::[0-9]+)?+(?!://)"
    ),
]
KINDS = list(
    dict.fromkeys(detector.kind for detector in STRONG_DETECTORS + WEAK_DETECTORS)
)
STRONG_KINDS = [detector.kind for detector in STRONG_DETECTORS]
SECRET_KINDS = ["assign", "hex", "passphrase", "random"]
_SCOPE_BREAK_PATTERN = r"\n[ \t\r]*+(?=\n|\[[\w. -]++\][ \t\r]*+\n)"


def find_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, detected ``spans`` sorted by start and kind, and link count ``n_links``.

    Credential components are linked if they are at most ``max_distance`` characters apart.
    """
    return _scan_documents(documents, max_distance).drop("key")


def find_credential_links(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return each link's ``doc_id`` and its ``earlier`` and ``later`` spans, one being a secret."""
    return _join_nearby_spans(_parts(_scan(documents)), max_distance).drop("key")


def redact_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace every reported span with ``[SECRET]``, updating ``n_chars`` if present."""

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        edits = ((span["start"], span["end"], "[SECRET]") for span in spans or ())
        return text and replace(text, edits)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    findings_df = (
        _scan_documents(documents, max_distance)
        .filter("size(spans) > 0")
        .select("key", "spans")
        .distinct()
    )
    joined_df = lookup_join(to_keyed_rows(documents), findings_df, "key")
    return with_text(joined_df, redact_udf(F.make_valid_utf8("row.text"), "spans"))


def _scan_documents(documents: DataFrame, max_distance: int) -> DataFrame:
    scanned_df = _scan(documents)
    candidates_df = _parts(scanned_df)
    strong_df = candidates_df.filter(F.col("span.kind").isin(STRONG_KINDS)).select(
        "key", "span", F.lit(0)
    )
    linked_df = _join_nearby_spans(candidates_df, max_distance).select(
        "key", F.explode(F.array("earlier", "later")), F.lit(1)
    )
    sort_key = F.struct(
        "span.start", F.array_position(F.lit(KINDS), F.col("span.kind")), "span"
    )
    findings_df = (
        strong_df.union(linked_df)
        .toDF("key", "span", "link_ends")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(sort_key))["span"].alias("spans"),
            F.expr("sum(link_ends) div 2").alias("n_links"),
        )
    )
    return lookup_join(scanned_df.select("key", "doc_id"), findings_df, "key").select(
        "key",
        "doc_id",
        F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _scan(documents: DataFrame) -> DataFrame:
    """Scan the texts in a single pass, materializing candidate offsets but not the matched text."""

    def find_candidates(texts: pa.Array) -> pa.Array:
        spans_by_row = enumerate(detect_spans(texts, STRONG_DETECTORS + WEAK_DETECTORS))
        candidates = [
            spans and _assign_scopes(texts[i].as_py(), spans)
            for i, spans in spans_by_row
        ]
        candidate_type = pa.struct(
            [("scope", pa.int32()), ("span", pa.struct(SPAN_FIELDS))]
        )
        return pa.array(candidates, pa.list_(candidate_type))

    schema = (
        "array<struct<scope: int, span: struct<kind: string, start: int, end: int>>>"
    )
    candidates_col = make_text_udf(schema, lambda: find_candidates)(clean_text())
    return materialize(
        documents.select(row_key(), "doc_id", candidates_col.alias("parts"))
    )


def _assign_scopes(text: str, spans: list[Span]) -> list[tuple[int, Span]]:
    """Assign a scope index to each span, dropping weak spans contained in a strong one."""
    scope_breaks = [
        match.start() for match in regex.finditer(_SCOPE_BREAK_PATTERN, text)
    ]
    scoped_spans, max_strong_end = [], 0
    for span in spans:
        if span.kind in STRONG_KINDS:
            max_strong_end = max(max_strong_end, span.end)
        elif span.end <= max_strong_end:
            continue
        scoped_spans.append((bisect_right(scope_breaks, span.start), span))
    return scoped_spans


def _parts(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.select("key", "doc_id", F.inline("parts")).distinct()


def _join_nearby_spans(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Run the interval join as an equi-join on bins of ``max_distance + 1`` characters.

    Matches from the same detector don't overlap, so the number of spans per bin is bounded
    regardless of how many the document contains.
    """
    end_bin = F.expr(f"span.end div {max_distance + 1}")
    earlier_df = candidates_df.select(
        "key",
        "scope",
        F.explode(F.array(end_bin, end_bin + 1)).alias("stretch"),
        F.col("span").alias("earlier"),
    )
    later_df = candidates_df.selectExpr(
        "key",
        "doc_id",
        "scope",
        f"span.start div {max_distance + 1} AS stretch",
        "span AS later",
    )
    return (
        earlier_df.join(later_df, ["key", "scope", "stretch"])
        .filter((F.col("later.start") - F.col("earlier.end")).between(0, max_distance))
        .filter(
            F.col("earlier.kind").isin(SECRET_KINDS)
            != F.col("later.kind").isin(SECRET_KINDS)
        )
        .select("key", "doc_id", "earlier", "later")
    )

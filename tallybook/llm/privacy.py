"""Redact personal data (PII) and the terms that could re-identify it.

Masking an address is of little use if the name beside it only ever appears with that address.
Following Sánchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization",
2016), corpus statistics measure how much a term ``t`` discloses about a protected entity ``c``:

    disclosure(c, t) = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

Probabilities are over all word positions of the corpus, and ``c`` is the event that a position lies
in the context window of an entity mention. A score of 1 means that the term identifies the entity.
In a document that mentions an entity, each term above the disclosure threshold is generalised to a
prefix, or removed if the terms sharing that prefix still exceed the threshold.

There is no minimum mention count. Counts can't distinguish a name that occurs once from a rare word
that appears near the entity by chance, so both are sanitised.

Documents without PII are never changed. Each input row produces one output row, even if its id is
null or duplicated. A null text stays null and has no spans, long texts are not truncated, and an
empty table returns an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import (
    to_keyed_rows,
    row_key,
    iter_slices,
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
from tallybook.llm.words import WordSplitter
from tallybook.operators.joins import lookup_join
from tallybook.sources.scratch import materialize


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_ip_address(match: regex.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 10 <= len(_extract_digits(match[0])) <= 15


_NUMBER_HINT_PATTERN = "[0-9][ ().0-9-]{6}"
# The lookbehinds are only an optimisation: they avoid retrying at every character of a long run.
DETECTORS = [
    Detector(
        "email",
        r"(?i)(?:\G|(?<![\w.%+-]))[\w.%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _NUMBER_HINT_PATTERN, _is_ip_address
    ),
    Detector("card", "[0-9](?:[ -]?[0-9]++)++", _NUMBER_HINT_PATTERN, _is_card_number),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _NUMBER_HINT_PATTERN, _is_phone_number
    ),
]
ENTITY_KINDS = [detector.kind for detector in DETECTORS]
REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class PrivacyPolicy:
    """Settings for detecting and generalising terms that could re-identify an entity."""

    max_disclosure: float = (
        0.9  # maximum fraction of an entity's information a term may disclose
    )
    context_words: int = 10  # context window size, in words on each side of a mention
    stem_letters: int = 3  # length of the prefix kept when a term is generalised


def find_personal_data(
    documents_df: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text``, and the redacted ``spans`` of the original text.

    Spans are sorted by start, then kind. Kinds are ``ENTITY_KINDS``, ``generalised`` and
    ``removed``.
    """
    return _sanitise_rows(documents_df, policy).select("row.doc_id", "text", "spans")


def sanitise(
    documents_df: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Sanitise each document's text, updating ``n_chars`` (if present) where the text changed."""
    return with_text(_sanitise_rows(documents_df, policy), F.col("text"))


def find_revealing_terms(
    documents_df: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Find the entity-term pairs that exceed the disclosure threshold.

    Returns ``entity`` (a hash), ``term``, ``disclosure`` and ``replacement``.
    """
    return _compute_revealing_terms(
        _extract_mentions(documents_df, policy), _count_terms(documents_df), policy
    )


def _sanitise_rows(documents_df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    mentions_df = _extract_mentions(documents_df, policy)
    revealing_df = materialize(
        _compute_revealing_terms(mentions_df, _count_terms(documents_df), policy)
    )
    doc_entities_df = mentions_df.select(
        "key", F.explode("contexts.entity").alias("entity")
    )
    # Join on term first to limit fan-out: a term reveals few entities, but a hot entity can have
    # any number of terms.
    edits_df = (
        mentions_df.select("key", F.explode("terms").alias("term"))
        .join(revealing_df, "term")
        .join(doc_entities_df, ["key", "entity"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("term", "replacement")).alias("edits"))
    )
    candidates_df = lookup_join(
        to_keyed_rows(documents_df.filter(_may_contain_entity())), edits_df, "key"
    )
    redacted = _make_redaction_udf()(clean_text("row.text"), "edits")
    passthrough_df = to_keyed_rows(documents_df.filter(~_may_contain_entity()))
    return (
        candidates_df.select("row", redacted.alias("new"))
        .select("row", "new.text", "new.spans")
        .union(passthrough_df.select("row", "row.text", F.array().cast(SPANS_SCHEMA)))
    )


def _may_contain_entity() -> Column:
    hints = dict.fromkeys(detector.hint for detector in DETECTORS)
    return F.coalesce("text", F.lit("")).rlike("|".join(hints))


def _compute_revealing_terms(
    mentions_df: DataFrame, term_counts_df: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    total_words = term_counts_df.agg(F.sum("uses")).first()[0] or 0
    stem = F.left("term", F.lit(policy.stem_letters)).alias("stem")
    pairs_df = materialize(
        mentions_df.select("copies", F.inline("contexts"))
        .select("copies", "entity", F.explode("near").alias("term"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"))
        .select("*", stem)
    )
    entities_df = pairs_df.groupBy("entity").agg(F.sum("together").alias("near_entity"))
    stem_pairs_df = pairs_df.groupBy("entity", "stem").agg(
        F.sum("together").alias("stem_together")
    )
    stem_counts_df = term_counts_df.groupBy(stem).agg(F.sum("uses").alias("stem_uses"))

    def compute_disclosure(cooccurrence_col: str, frequency_col: str) -> Column:
        information = F.log(total_words / F.col("near_entity"))
        return 1 + F.try_divide(
            F.log(F.col(cooccurrence_col) / F.col(frequency_col)), information
        )

    revealing_df = (
        lookup_join(pairs_df.join(term_counts_df, "term"), entities_df, "entity")
        .withColumn("disclosure", compute_disclosure("together", "uses"))
        .filter(F.col("disclosure") > policy.max_disclosure)
    )
    stem_is_safe = (F.col("stem") != F.col("term")) & (
        compute_disclosure("stem_together", "stem_uses") <= policy.max_disclosure
    )
    replacement = F.when(stem_is_safe, F.concat("stem", F.lit("*"))).otherwise(REMOVED)
    joined_df = lookup_join(
        lookup_join(revealing_df, stem_pairs_df, "entity", "stem"),
        stem_counts_df,
        "stem",
    )
    return joined_df.select(
        "entity", "term", "disclosure", replacement.alias("replacement")
    )


def _count_terms(documents_df: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``term`` across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in batches:
            for texts in iter_slices(batch[0]):
                words = splitter.split(texts.to_pylist())
                terms = pa.array(words.vocabulary(), pa.string())
                yield pa.record_batch({"term": terms, "uses": np.bincount(words.term)})

    counts_df = documents_df.select(clean_text()).mapInArrow(
        count_partition, "term string, uses long"
    )
    return materialize(counts_df.groupBy("term").agg(F.sum("uses").alias("uses")))


def _analyse_texts(splitter: WordSplitter, texts: pa.Array) -> Iterator[tuple]:
    """Yield each text, its entity spans, and the terms, starts and ends of its non-entity words."""
    strings = texts.to_pylist()
    words = splitter.split(strings)
    vocabulary = np.array(words.vocabulary(), object)
    for row, (text, spans) in enumerate(zip(strings, detect_spans(texts, DETECTORS))):
        entity_mask = np.zeros(len(text), bool)
        for span in spans:
            entity_mask[span.start : span.end] = True
        indices = np.arange(words.first[row], words.first[row + 1])
        indices = indices[
            ~entity_mask[words.start[indices]] & ~entity_mask[words.end[indices] - 1]
        ]
        yield text, spans, vocabulary[words.term[indices]], words.start[
            indices
        ], words.end[indices]


def _hash_entity(text: str, span: Span) -> str:
    value = text[span.start : span.end]
    value = _extract_digits(value) if span.kind in ("card", "phone") else value.lower()
    return xxhash.xxh3_128_hexdigest(f"{span.kind}:{value}".encode())


def _extract_mentions(documents_df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Extract ``terms`` and per-entity context words (``contexts``) from distinct rows with PII."""
    window_size = policy.context_words
    terms_type = pa.list_(pa.string())
    context_type = pa.struct([("entity", pa.string()), ("near", terms_type)])
    result_type = pa.struct(
        [("terms", terms_type), ("contexts", pa.list_(context_type))]
    )

    def extract_contexts(text, spans, terms, starts, _ends) -> tuple:
        windows = defaultdict(set)
        for span in spans:
            next_idx = int(np.searchsorted(starts, span.start))
            window = range(
                max(next_idx - window_size, 0), min(next_idx + window_size, len(terms))
            )
            windows[_hash_entity(text, span)].update(window)
        contexts = [
            (entity, terms[sorted(indices)].tolist())
            for entity, indices in windows.items()
        ]
        return sorted(set(terms)) if spans else [], contexts

    def make_extractor():
        splitter = WordSplitter()
        return lambda texts: pa.array(
            [extract_contexts(*x) for x in _analyse_texts(splitter, texts)], result_type
        )

    schema = "terms array<string>, contexts array<struct<entity: string, near: array<string>>>"
    return materialize(
        documents_df.filter(_may_contain_entity())
        .groupBy(row_key(), "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("found", make_text_udf(schema, make_extractor)(clean_text()))
        .select("key", "copies", "found.*")
    )


def _make_redaction_udf():
    """Create a UDF that maps a text and its term edits to the redacted text and replaced spans."""
    result_type = pa.struct(
        [("text", pa.string()), ("spans", pa.list_(pa.struct(SPAN_FIELDS)))]
    )

    def redact(edits, text, spans, terms, starts, ends) -> tuple:
        # If a term reveals several entities, removal takes precedence over generalisation.
        sorted_edits = sorted(
            edits or (), key=lambda edit: edit["replacement"] == REMOVED
        )
        replacements = {edit["term"]: edit["replacement"] for edit in sorted_edits}
        changes = [(span, f"[{span.kind.upper()}]") for span in spans]
        for term, start, end in (
            zip(terms, starts.tolist(), ends.tolist()) if edits else ()
        ):
            if new_term := replacements.get(term):
                kind = "removed" if new_term == REMOVED else "generalised"
                changes.append((Span(kind, start, end), new_term))
        changes.sort(key=lambda change: change[0].start)
        new_text = replace(
            text, ((span.start, span.end, new_term) for span, new_term in changes)
        )
        return new_text, [span for span, _ in changes]

    def redact_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        for batch_texts, batch_edits in batches:
            edits = iter(batch_edits.to_pylist())
            for texts in iter_slices(batch_texts):
                analysed = _analyse_texts(splitter, texts)
                yield pa.array(
                    [redact(next(edits), *parts) for parts in analysed], result_type
                )

    return F.arrow_udf(redact_batches, f"text string, spans {SPANS_SCHEMA}")

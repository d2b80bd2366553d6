"""Language identification with span-level labels for mixed-language texts.

A word's script restricts its candidates to the languages that use that script. Naive Bayes over
character n-grams scores the candidates, and Viterbi decoding finds the best label sequence for the
whole text, with a penalty for each language switch. The dominant language is the one covering the
most letters, with ties broken by name. Words in a script that no trained language uses form ``und``
spans, which lower the score; a text with only such words has score 0.

Each input row produces one output row, regardless of its id, and the result depends only on its
text. Null texts and texts without letters are ``und`` with score 0, as is every text if the model
has no languages. Long texts are not truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import (
    SLICE_BYTES,
    iter_slices,
    struct_array,
    make_text_udf,
    clean_text,
)
from tallybook.llm.words import SCRIPT_COUNT, Words, WordSplitter

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.3
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 17
_NUM_NGRAM_FEATURES = 1 << _FEATURE_BITS
# A language is a candidate for a script if at least this share of its words use that script.
_MIN_SCRIPT_SHARE = 0.001
# Probability that a word, such as a name, carries no information about the surrounding language.
_FOREIGN_WORD_PROB = 0.02
# Viterbi uses fixed-point integer scores so that ties and the convergence check are exact.
_UNITS_PER_NAT = 64
_IMPOSSIBLE_SCORE = -(1 << 20)
_WORDS_PER_LANE = 128

_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by :func:`train_language_model`. Takes about 0.5 MB per language."""

    languages: list[str]
    log_probabilities: np.ndarray  # shape: (languages, hashed n-grams)
    writes_script: np.ndarray  # shape: (languages, scripts)

    def identify(
        self, text_col: str = "text", switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` for a text column.

        ``score`` is the share of letters labelled ``lang``, times the probability that those
        letters are in that language rather than any other. ``switch_penalty`` is in nats.
        """

        def make_predictor():
            splitter = WordSplitter()
            return lambda texts: self._label(
                splitter.split(texts.to_pylist()), switch_penalty
            )

        slice_bytes = SLICE_BYTES // (1 + len(self.languages) // 8)
        return make_text_udf(_RESULT_SCHEMA, make_predictor, slice_bytes)(
            clean_text(text_col)
        )

    def _term_scores(self, words: Words) -> np.ndarray:
        """Return each language's log probability given each term alone. The last row is ``und``."""
        uses_script = self.writes_script[:, words.term_script]
        is_candidate = np.vstack([uses_script, ~uses_script.any(axis=0)])
        log_likelihoods = np.zeros(is_candidate.shape)
        for term_ids, hashes in _iter_ngram_hashes(words):
            for lang_id in np.flatnonzero(uses_script.any(axis=1)):
                weights = self.log_probabilities[lang_id].take(hashes)
                log_likelihoods[lang_id] += np.bincount(
                    term_ids, weights, log_likelihoods.shape[1]
                )
        # N-grams of every size cover the same letters, so average the log likelihoods across sizes.
        log_likelihoods = np.where(
            is_candidate, log_likelihoods / _MAX_NGRAM_SIZE, -np.inf
        )
        scores = (
            np.log(
                (1 - _FOREIGN_WORD_PROB) * _softmax(log_likelihoods)
                + _FOREIGN_WORD_PROB
            )
            * _UNITS_PER_NAT
        )
        return np.where(is_candidate, np.rint(scores), _IMPOSSIBLE_SCORE).astype(
            np.int32
        )

    def _label(self, words: Words, switch_penalty: float) -> pa.Array:
        num_texts = len(words.first) - 1
        labels = pa.array([*self.languages, UNDETERMINED])
        dominant_langs = np.full(num_texts, len(self.languages))
        text_scores = np.zeros(num_texts)
        first_words = last_words = span_langs = np.empty(0, np.int64)
        if self.languages and len(words.term):
            word_scores = self._term_scores(words).take(words.term, axis=1)
            first_words, span_langs = viterbi(
                word_scores, words.first, round(switch_penalty * _UNITS_PER_NAT)
            )
            last_words = np.append(first_words[1:], len(words.term)) - 1
            dominant_langs, text_scores = _get_dominant_languages(
                words, word_scores, first_words, span_langs
            )

        start = words.start[first_words].astype(np.int32)
        end = words.end[last_words].astype(np.int32)
        spans = struct_array(lang=labels.take(span_langs), start=start, end=end)
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.first), spans
        )
        return struct_array(
            lang=labels.take(dominant_langs), score=text_scores, spans=spans
        )


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Only aggregated feature counts are collected to the driver. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` labels, which bounds the size of the model sent to tasks.
    """

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in batches:
            for lang in batch["lang"].unique():
                text_slices = iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts = sum(
                    _count_features(splitter.split(texts.to_pylist()))
                    for texts in text_slices
                )
                feature_ids = np.flatnonzero(counts)
                columns = [
                    pa.repeat(lang, len(feature_ids)),
                    feature_ids,
                    counts[feature_ids],
                ]
                yield pa.record_batch(columns, ["lang", "feature", "uses"])

    labelled_df = labelled_df.filter("lang IS NOT NULL").select(
        "lang", clean_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        labelled_df.mapInArrow(
            count_partition_features, "lang string, feature long, uses double"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_NGRAM_FEATURES + SCRIPT_COUNT))
    lang_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_ids, totals["feature"].to_numpy()] = totals["uses"].to_numpy()

    ngram_counts = counts[:, :_NUM_NGRAM_FEATURES]
    script_counts = counts[:, _NUM_NGRAM_FEATURES:]
    # Smooth all languages equally, so unseen n-grams don't favour the one with the least data.
    smoothed_probs = (
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        + 0.01 / _NUM_NGRAM_FEATURES
    )
    writes_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, np.log(smoothed_probs).astype(np.float32), writes_script
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and labelled ``spans`` with code point offsets."""
    prediction = model.identify("text", switch_penalty)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (default: all of the model's languages).

    A model with no languages can't classify anything, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify()
    allowed_languages = model.languages if languages is None else languages
    return documents.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def viterbi(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode concatenated texts, returning the first word index and the language of each span.

    ``scores`` has shape (languages, words); ``text_offsets`` is as in :attr:`Words.first`.
    """
    num_words = scores.shape[1]
    is_text_start = np.zeros(num_words + 1, bool)
    is_text_start[text_offsets] = True
    switch_scores = np.where(is_text_start[:-1], 0, -penalty).astype(np.int32)
    path_scores = _viterbi_forward(scores, switch_scores)

    # A path switches from the best language wherever its own trailed by more than the penalty.
    is_switch = (np.roll(path_scores, 1, axis=1) < switch_scores) | is_text_start[:-1]
    last_switch = np.maximum.accumulate(
        is_switch * np.arange(num_words, dtype=np.int32), axis=1
    )
    span_starts, span_langs = [], []
    span_ends = np.flatnonzero(is_text_start[1:])
    while len(span_ends):
        span_langs.append(path_scores[:, span_ends].argmax(axis=0))
        span_starts.append(last_switch[span_langs[-1], span_ends])
        span_ends = span_starts[-1][~is_text_start[span_starts[-1]]] - 1
    order = np.argsort(np.concatenate(span_starts))
    return np.concatenate(span_starts)[order], np.concatenate(span_langs)[order]


def _viterbi_forward(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Run the forward pass, returning each language's best path score relative to the overall best.

    Words are split into lanes that are processed in parallel. Each lane starts from a guessed state
    and is recomputed whenever the previous lane ends in a different one. Relative scores quickly
    become independent of the initial state, so this converges to the exact values in a few passes
    (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence",
    2014).
    """
    num_languages, num_words = scores.shape
    num_lanes = -(-num_words // _WORDS_PER_LANE)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.pad(values, [(0, 0), (0, num_lanes * _WORDS_PER_LANE - num_words)])
        return padded.reshape(-1, num_lanes, _WORDS_PER_LANE).transpose(2, 0, 1).copy()

    scores = split_into_lanes(scores)
    switch_scores = split_into_lanes(switch_scores[None])
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((num_languages, num_lanes), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        prev_scores = initial_scores[:, stale_lanes]
        lane_scores = scores.take(stale_lanes, axis=2)
        for step_scores, step_switch_scores in zip(
            lane_scores, switch_scores.take(stale_lanes, axis=2)
        ):
            step_scores += np.maximum(prev_scores, step_switch_scores)
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (initial_scores[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_scores[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_languages, -1)[:, :num_words]


def _get_dominant_languages(
    words: Words, scores: np.ndarray, span_starts: np.ndarray, span_langs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant language and score. The last row of ``scores`` is ``und``."""
    num_labels = len(scores)
    num_texts = len(words.first) - 1
    text_ids = np.searchsorted(words.first, span_starts, "right") - 1
    letter_counts = np.zeros((num_labels, num_texts))
    np.add.at(
        letter_counts,
        (span_langs, text_ids),
        np.add.reduceat(words.end - words.start, span_starts),
    )
    dominant_langs = np.where(
        letter_counts.any(axis=0), letter_counts[:-1].argmax(axis=0), num_labels - 1
    )

    span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=np.int64) * (
        span_langs == dominant_langs[text_ids]
    )
    total_scores = np.array(
        [np.bincount(text_ids, row, num_texts) for row in span_scores]
    )
    confidence = _softmax(total_scores / _UNITS_PER_NAT).max(axis=0)
    return dominant_langs, confidence * letter_counts[:-1].max(axis=0) / np.maximum(
        letter_counts.sum(axis=0), 1
    )


def _iter_ngram_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the term id and hash of every n-gram in the space-padded terms."""
    offsets = words.term_offsets
    padded = np.insert(words.letters, np.repeat(offsets, 2)[1:-1], ord(" "))
    term_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 2)
    hashes = np.zeros(len(padded) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + padded[shift:]) * np.uint32(0x9E3779B1)
        within_term = term_ids[: len(hashes)] == term_ids[shift:]
        yield term_ids[shift:][within_term], (
            hashes[within_term] >> (32 - _FEATURE_BITS)
        ).astype(np.intp)


def _count_features(words: Words) -> np.ndarray:
    """Return the hashed n-gram counts followed by the script counts."""
    term_counts = np.bincount(words.term).astype(float)
    ngram_counts = sum(
        np.bincount(hashes, term_counts[ids], _NUM_NGRAM_FEATURES)
        for ids, hashes in _iter_ngram_hashes(words)
    )
    return np.concatenate(
        [ngram_counts, np.bincount(words.term_script, term_counts, SCRIPT_COUNT)],
        dtype=float,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)

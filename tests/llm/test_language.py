"""Test language identification on synthetic languages and Viterbi against a naive reference."""

from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import queries
from tallybook.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
    viterbi,
)
from tallybook.llm.words import WordSplitter
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table
from tests.support import multiset, values

SYLLABLES = {
    "aa": "ka lo mi ne su tri vo wex",
    "bb": "sch ung ei ach ölz pf",
    "cc": "да не то ми жу",
}


def make_labelled_df(spark, rows):
    return table(spark, {"lang": pa.string(), "text": pa.string()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(7, 500, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        make_labelled_df(spark, [*rows, (None, "zzz"), ("dd", None), ("dd", "12")])
    )


def test_splits_words_on_script_boundaries_and_keeps_combining_marks():
    words = WordSplitter().split(["🙂 Cafe\u0301 x1Да-нетok", "", "\u0301 ?"])
    assert [words.vocabulary()[term] for term in words.term] == [
        "cafe\u0301",
        "x",
        "да",
        "нет",
        "ok",
    ]
    assert (words.first.tolist(), words.start[0], words.end[0]) == ([0, 5, 5, 5], 2, 7)


@pytest.mark.parametrize(("spread", "penalty"), [(9, 12), (2, 30), (1, 5), (9, 0)])
def test_viterbi_finds_optimal_path_per_document(spread, penalty):
    doc_offsets = np.array([0, 0, 1, 700, 700, 768, 2000])
    scores = -np.random.default_rng(spread).integers(
        spread, size=(3, 2000), dtype=np.int32
    )
    span_starts, languages = viterbi(scores, doc_offsets, penalty)
    path = np.repeat(languages, np.diff(span_starts, append=2000))
    for start, stop in pairwise(np.unique(doc_offsets)):
        best_scores = np.zeros(3)
        for word_idx in range(start, stop):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, word_idx]
            )
        doc_states = path[start:stop]
        switches = np.count_nonzero(np.diff(doc_states))
        assert (
            scores[doc_states, range(start, stop)].sum() - penalty * switches
            == best_scores.max()
        )


def test_segments_mixed_language_text_ignoring_single_foreign_word(spark, model):
    segments = [
        generate_text(1, 30),
        generate_text(2, 12, SYLLABLES["bb"]),
        generate_text(3, 1, SYLLABLES["cc"]),
    ]
    segments[0] += f" schung {generate_text(4, 9)}"
    text = ". 🙂 ".join(segments)
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [(s.lang, text[s.start : s.end]) for s in row.spans] == list(
        zip(SYLLABLES, segments)
    )
    assert row.lang == "aa"
    assert 0.6 < row.score < 0.9


def test_unseen_script_does_not_count_towards_any_language(spark, model):
    greek_text = generate_text(5, 400, "κα λο μι νε")
    known_text = generate_text(2, 20, SYLLABLES["bb"])
    texts = [
        greek_text,
        f"{greek_text} {known_text}",
        f"{known_text} καλο {known_text}",
    ]
    docs_df = documents(spark, enumerate(texts))

    def approx_known_fraction(text):
        return pytest.approx(
            mean(letter not in greek_text for letter in text.replace(" ", ""))
        )

    assert values(identify_languages(docs_df, model), "doc_id", "lang", "score") == [
        (0, "aa", 0.0),
        (1, "bb", approx_known_fraction(texts[1])),
        (2, "bb", approx_known_fraction(texts[2])),
    ]
    assert values(filter_by_language(docs_df, model), "doc_id") == [2]


def test_accuracy_on_held_out_documents(spark, medium_data):
    true_labels = dict(
        values(queries.table(spark, medium_data, "documents"), "doc_id", "lang")
    )
    rows = queries.language_labels(spark, medium_data).collect()
    assert len(rows) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.95
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(generate_text(1, 20)), (904, "12 + 3 \u0301")]
    docs_df = documents(spark, rows)
    actual = values(identify_languages(docs_df, model), "doc_id", "lang", "score")
    assert multiset(actual) == multiset(
        [
            *((doc_id, "aa", 1.0) for doc_id, _ in rows[:4]),
            *((i, "und", 0.0) for i, _ in rows[4:]),
        ]
    )
    assert values(filter_by_language(docs_df, model), "doc_id", "score") == [
        (doc_id, "score") for doc_id, _ in rows[:4]
    ]
    assert filter_by_language(docs_df, model, ["bb"]).collect() == []
    assert identify_languages(documents(spark, []), model).collect() == []


def test_handles_tied_scores_and_empty_training_set(spark):
    docs_df = documents(spark, [(1, "same"), (2, "?")])
    tied_model = train_language_model(
        make_labelled_df(spark, [("y", "same"), ("x", "same")])
    )
    assert values(identify_languages(docs_df, tied_model), "lang", "score") == [
        ("und", 0),
        ("x", 0.5),
    ]
    untrained_model = train_language_model(make_labelled_df(spark, []))
    assert values(identify_languages(docs_df, untrained_model), "lang") == [
        "und",
        "und",
    ]
    assert values(filter_by_language(docs_df, untrained_model), "doc_id") == [1]

"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pyarrow as pa
import pytest

from tallybook.llm import queries
from tallybook.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table
from tests.support import final_plan, multiset, values

QUESTION_TEMPLATE = "{} walks {} {} to the lake, and {} walks {} {} more than {}. How far does {} walk in all?"
QUESTION = QUESTION_TEMPLATE.format("Ada", 3, "miles", "Ben", 2, "miles", "Ada", "Ben")
SHORT_QUESTION = "which is the deepest lake on earth"
NUMERIC_TEXT = " ".join(str(n * n) for n in range(20))
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, "the lake"),
    (5, None),
    (6, ""),
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


@pytest.mark.parametrize("max_broadcast_windows", [1000, 0])
def test_distinguishes_leaks_from_similar_text(spark, max_broadcast_windows):
    cases = {
        **{f"{generate_text(n, n)} {QUESTION}": [1] for n in range(9)},
        QUESTION.upper().replace(" ", "\n "): [1],
        QUESTION.lower(): [1],
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "McKay", "seven", "km", "Zoë", "McKay"
        ): [1],
        QUESTION_TEMPLATE.format("Cy", 4, "km", "Di", 4, "hours", "Ed", "Flo"): [],
        f"{generate_text(1, 9)} {SHORT_QUESTION}? {QUESTION}": [1, 2],
        SHORT_QUESTION.removesuffix("earth"): [],
        " ".join(QUESTION.split()[:12]): [],
        NUMERIC_TEXT: [3],
        " ".join(map(str, range(500, 540))): [],
        "we swam in the lake": [],
    }
    docs_df = documents(spark, enumerate(cases))
    config = MatchConfig(max_broadcast_windows=max_broadcast_windows)
    flagged_df = flag_contaminated(docs_df, make_benchmark_df(spark), config)
    assert values(flagged_df, "doc_id", "contaminated", "item_ids") == [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in enumerate(cases.values())
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(flagged_df)
    )


def test_template_match_allows_grammatical_agreement_changes(spark):
    template = "{} takes {} dog on {} {} {} walk, and then {} runs {} {}. How far does that take {}?"
    item = template.format("Ada", "her", "a", 3, "mile", "she", 2, "miles", "her")
    texts = [
        template.format("Ben", "his", "an", 8, "km", "he", 5, "km", "him"),
        template.format("Cy", "their", "an", 80, "foot", "they", 90, "feet", "them"),
        template.format("Ben", "his", "an", 8, "km", "nobody", 5, "km", "him"),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, [(1, item)])
    )
    assert values(matches_df, "doc_id", "verbatim", "consistency", "leak") == [
        (0, False, 1, True),
        (1, False, 1, True),
    ]


def test_flags_mostly_numeric_questions_with_substituted_values(spark):
    template = (
        "{} drives {} km in {} hours. {} drives {} km in {} hours. Who is faster?"
    )
    variant = template.format("Max", 80, 4, "Eva", 50, 5)
    other_numbers = " ".join(map(str, range(500, 520)))
    items = [
        (1, template.format("Tom", 60, 2, "Ann", 90, 3)),
        (2, f"Find the median: {NUMERIC_TEXT}"),
        (3, f"{generate_text(3, 20)} {NUMERIC_TEXT} or else {NUMERIC_TEXT}"),
        (4, "Sort 5, 3, 8, 1, 9 and 4"),
    ]
    cases = {
        **{
            f"{generate_text(n, n)} {variant} {generate_text(n, n)}": [1]
            for n in range(8)
        },
        variant.removesuffix("Who is faster?"): [1],
        template.format("Tom", 60, 2, "ann", 90, 3): [1],
        template.format("Max", 4, 4, "Max", 4, 4): [],
        f"Find the median: {other_numbers}": [2],
        f"{other_numbers} or else {other_numbers}": [],
        "Pages 1, 2, 3, 4, 5 and 6": [],
    }
    flagged_df = flag_contaminated(
        documents(spark, enumerate(cases)), make_benchmark_df(spark, items)
    )
    assert values(flagged_df, "doc_id", "item_ids") == list(enumerate(cases.values()))


def test_match_reports_token_span_and_consistency(spark):
    text = "so then " + QUESTION_TEMPLATE.format(
        "Cy", 4, "km", "Di", 5, "km", "Di", "Cy"
    )
    [match] = find_benchmark_matches(
        documents(spark, [(7, text)]), make_benchmark_df(spark)
    ).collect()
    assert (match.doc_id, match.item_id, match.first_token, match.end_token) == (
        7,
        1,
        2,
        24,
    )
    assert (match.verbatim, match.consistency, match.leak) == (False, 6 / 8, False)


def test_query_finds_every_13_gram_overlap(spark, medium_data):
    def iter_ngrams(table_name):
        for row_id, text, *_ in queries.table(spark, medium_data, table_name).collect():
            words = re.findall(r"\w+", text.lower())
            yield row_id, set(zip(*(words[offset:] for offset in range(13))))

    item_ngrams = dict(iter_ngrams("benchmark"))
    expected = [
        (n, sorted(i for i in item_ngrams if item_ngrams[i] & ngrams))
        for n, ngrams in iter_ngrams("documents")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert values(
        queries.benchmark_leaks(spark, medium_data), "doc_id", "item_ids"
    ) == sorted(expected)


def test_long_numeric_sequences_only_match_verbatim(spark):
    item_text, other_text = (
        " ".join(map(str, range(start, start + 20_000))) for start in (0, 50_000)
    )
    flagged_df = flag_contaminated(
        documents(spark, enumerate([item_text, other_text])),
        make_benchmark_df(spark, [(1, item_text)]),
    )
    assert values(flagged_df, "doc_id", "n_windows") == [(0, 20_000 - 12), (1, 0)]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(QUESTION)
    docs_df = documents(spark, rows)
    null_id_benchmark_df = make_benchmark_df(spark, [(None, QUESTION)])
    flagged = values(
        flag_contaminated(docs_df, null_id_benchmark_df), "doc_id", "contaminated"
    )
    assert multiset(flagged) == multiset((doc_id, bool(text)) for doc_id, text in rows)
    assert values(
        drop_contaminated(docs_df, null_id_benchmark_df), "doc_id", "tokens"
    ) == [(doc_id, "tokens") for doc_id, text in rows if not text]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == len(rows)
    assert flag_contaminated(documents(spark, []), null_id_benchmark_df).collect() == []

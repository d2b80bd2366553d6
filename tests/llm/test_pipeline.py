"""End-to-end tests for the five-stage pipeline. All texts and email addresses are synthetic."""

from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from tallybook.sources.scratch import get_shared_folder, materialize
from tests.llm.corpus import generate_text, table
from tests.support import list_file_names, values

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}


def write_corpus(spark, data_dir, rows, benchmark_texts):
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    schema = {"item_id": pa.int64(), "text": pa.string()}
    table(spark, schema, enumerate(benchmark_texts)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, generate_text(1, 30_000), "aa", None),
        (2, generate_text(1, 30_000) + " kalo", "aa", None),
        (3, f"{generate_text(3, 40)} {generate_text(99, 20)}", "aa", None),
        *[(4, "kalo mine ann@mail.example", None, 26)] * 2,
        (None, generate_text(5, 40), "aa", None),
        (6, "12 34", "aa", 5),
        (7, "", "aa", 0),
        (8, None, None, None),
    ]
    write_corpus(spark, tmp_path, rows, [generate_text(99, 20)])
    docs_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(values(docs_df, "doc_id"))
    assert ids_by_stage == [
        [1, 2, 3, 4, 4, None],
        [1, 3, 4, None],
        [1, 4, None],
        [1, 4, None],
    ]
    assert values(docs_df.filter("doc_id = 4"), "text", "n_chars") == [
        ("kalo mine [EMAIL]", 17)
    ]
    assert set(
        values(corpus_pipeline.pack(spark, docs_df, str(tmp_path)), "doc_id")
    ) == {1, 4, None}


def test_run_writes_stage_outputs_and_cleans_up_scratch_data(spark, tmp_path):
    rows = [(1, "kalo mine ann@mail.example", "aa", 26), (2, "12 34", "aa", 5)]
    write_corpus(spark, tmp_path, rows, [generate_text(99, 20)])
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    output_dir = tmp_path / "output"
    files_before = list_file_names(scratch_dir)

    assert values(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)), "doc_id"
    ) == [1]
    assert {stage_dir.name for stage_dir in output_dir.iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
    # In this corpus both words only occur next to the email address, so they are quasi-identifiers.
    assert values(spark.read.parquet(f"{output_dir}/pii"), "text") == [
        "[REMOVED] [REMOVED] [EMAIL]"
    ]
    assert list_file_names(scratch_dir) == files_before


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""A five-stage pipeline that turns raw documents into training batches.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds ``documents.parquet``
and ``benchmark.parquet``. All but the last preserve the input columns, regardless of their names.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm.decontamination import drop_contaminated
from tallybook.llm.language import filter_by_language, train_language_model
from tallybook.llm.packing import Tokenizer, explode_batch_slots, build_padded_batches
from tallybook.llm.privacy import sanitise
from tallybook.llm.queries import table
from tallybook.llm.simhash import drop_near_duplicates
from tallybook.session import apply_defaults
from tallybook.sources.scratch import new_scratch_path, short_lived, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` and keep texts in any known language.

    Drops texts that are null, contain no letters or have no clear dominant language. Duplicate rows
    are kept or dropped together, and null ids do not affect the result.
    """
    apply_defaults(spark)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that leak a benchmark item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are kept, and null texts stay null."""
    apply_defaults(spark)
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into padded batches, one row per slot. A null or empty text yields one token."""
    apply_defaults(spark)
    return explode_batch_slots(build_padded_batches(docs, Tokenizer()))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the batches packed from the ``pii`` output.

    Each result is materialized as Parquet in ``<output_dir>/<stage>``, and the stage's intermediate
    data is then freed. ``output_dir`` is a new directory, by default in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

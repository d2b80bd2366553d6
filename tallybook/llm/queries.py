"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as
``<table>.parquet``. The ``*_SQL`` constants are independent reference implementations for DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import credentials, privacy
from tallybook.llm.decontamination import flag_contaminated
from tallybook.llm.language import identify_languages, train_language_model
from tallybook.llm.main_text import extract_main_text, train_extractor
from tallybook.llm.packing import Tokenizer, explode_batch_slots, build_padded_batches
from tallybook.llm.repeats import remove_repeats
from tallybook.llm.simhash import find_near_duplicate_groups
from tallybook.llm.starter_pages import generate_starter_pages
from tallybook.llm.starter_urls import generate_starter_urls
from tallybook.llm.top_k import quantise, find_top_inner_products
from tallybook.llm.url_filter import Rule, classify_urls, train_url_model
from tallybook.session import apply_defaults

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session defaults and read a corpus table from Parquet."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's high-confidence secrets and weak matches linked to another match."""
    secrets_df = credentials.find_secrets(table(spark, data_dir, "documents"))
    return secrets_df.select(
        "doc_id", *_summarise_spans(credentials.STRONG_KINDS), "n_links"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and the terms that could re-identify it."""
    pii_df = privacy.find_personal_data(table(spark, data_dir, "documents"))
    return pii_df.select("doc_id", *_summarise_spans(privacy.ENTITY_KINDS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out 25% of the labels from training."""
    documents_df = table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(documents_df.filter(~held_out))
    return identify_languages(documents_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantised inner product."""
    embeddings_df = table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantise("embedding").alias("vector"))
    return find_top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(
        list_sum(list_transform(list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2])), 0
    )::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    model = train_extractor(generate_starter_pages(spark))
    extracted_df = extract_main_text(table(spark, data_dir, "pages"), model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_repeats(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, batch, slot and padded token ids of every sequence in the documents."""
    return explode_batch_slots(
        build_padded_batches(table(spark, data_dir, "documents"), Tokenizer())
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items in each document, whether verbatim or with different parameters."""
    return flag_contaminated(
        *(table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the classifier."""
    model = train_url_model(generate_starter_urls(spark))
    return classify_urls(table(spark, data_dir, "pages"), model, URL_RULES)


def _summarise_spans(base_kinds: list[str]) -> list[Column]:
    """Summarise ``spans`` as a count per base kind, a hash of those spans and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return [
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]

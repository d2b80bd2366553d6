"""Convert raw files into classified documents, one row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.fields import parse_value
from tallybook.functions.logic import seconds_between
from tallybook.functions.text import (
    detect_charset,
    decode_text,
    is_utf8,
    split_text_lines,
)
from tallybook.operators.joins import lookup_join
from tallybook.operators.routing import (
    DATE_LABELS,
    extract_date_text,
    classify_document,
    detect_markers,
)
from tallybook.operators.scans import BLOCK_KEY, BLOCK_LINES, with_block
from tallybook.provider import DEFAULT_PROVIDER, Provider
from tallybook.schemas import DATE
from tallybook.sources.scratch import checkpoint


def is_signature() -> Column:
    """Return whether a file is an S/MIME signature attachment."""
    file_name = F.col("file_name")
    return file_name.startswith("smime") & file_name.endswith(".p7s")


def has_provider_tag(provider: Provider = DEFAULT_PROVIDER) -> Column:
    """Return whether the file name contains the provider's file tag."""
    return F.col("file_name").contains(provider.file_tag)


def is_document(provider: Provider = DEFAULT_PROVIDER) -> Column:
    """Return whether a raw file is one of the provider's documents."""
    return has_provider_tag(provider) & ~is_signature() & (F.length("content") > 0)


def sanitise_file_name() -> Column:
    """Sanitise the file name so it cannot be parsed as a command-line option."""
    return F.regexp_replace("file_name", "^-*", "_")


def list_documents(
    files: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """List the provider's documents among raw ``files``."""
    return files.filter(is_document(provider)).select(
        "file_name",
        sanitise_file_name().alias("safe_name"),
        F.length("content").cast("bigint").alias("size_bytes"),
        "received_at",
    )


def read_files(files: DataFrame, provider: Provider = DEFAULT_PROVIDER) -> DataFrame:
    """Decode and classify raw ``files`` and extract their registry dates, without a shuffle.

    Files that are not documents are kept, with null ``text`` and ``doc_class``.
    """
    content = F.col("content")
    charset = F.col("charset")
    text = F.col("text")
    doc_class = F.when(
        text.isNotNull(), classify_document(*detect_markers(text, provider))
    )
    classified = (
        files.withColumn(
            "charset", F.when(is_document(provider), detect_charset(is_utf8(content)))
        )
        .withColumn("text", F.when(charset.isNotNull(), decode_text(content, charset)))
        .withColumn("doc_class", doc_class)
        .drop("content")
    )
    return with_registry_date(classified, DATE_LABELS)


def read_documents(
    files: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Apply :func:`read_files` to the provider's documents only."""
    return read_files(files.filter(is_document(provider)), provider)


def with_registry_date(documents: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Parse ``registry_date`` from date lines; set ``bad_date`` if they conflict or are invalid."""
    date_strings = F.transform(
        split_text_lines(F.col("text")), lambda line: extract_date_text(line, labels)
    )
    is_registry = F.col("doc_class").isin("payments", "refunds")
    dates = F.when(is_registry, F.array_distinct(F.array_compact(date_strings)))
    return (
        documents.withColumn("dates", dates)
        .withColumn(
            "registry_date",
            parse_value(F.expr("if(size(dates) = 1, dates[0], '')"), DATE),
        )
        .withColumn(
            "bad_date", F.expr("get(dates, 0) IS NOT NULL AND registry_date IS NULL")
        )
        .drop("dates")
    )


def split_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per line, numbered from 1, keeping the other columns."""
    return (
        documents.select(
            "*", F.posexplode(split_text_lines(F.col("text"))).alias("line_no", "line")
        )
        .withColumn("line_no", F.expr("line_no + 1L"))
        .drop("text")
    )


def route_document_lines(documents: DataFrame, by_block: bool = False) -> DataFrame:
    """Return document lines in the ``routing.route_lines`` format, repartitioning large files.

    Args:
        by_block: also repartition small files by block, as required for a scan in line order.
    """
    with_size_flag = documents.withColumn(
        "many_blocks", F.octet_length("text") >= BLOCK_LINES
    )
    lines = with_block(split_lines(with_size_flag))
    if by_block:
        return lines.repartition(*BLOCK_KEY)
    return lines.filter("NOT many_blocks").union(
        lines.filter("many_blocks").repartition(*BLOCK_KEY)
    )


def build_archive_entries(documents: DataFrame) -> DataFrame:
    """Build archive entries named by registry date, falling back to the arrival timestamp."""
    arrival_time = F.translate(
        F.substring(F.col("received_at").cast("string"), 1, 19), " :", "__"
    )
    prefix = F.coalesce(F.col("registry_date").cast("string"), arrival_time)
    suffix = F.when(F.col("doc_class") == "refunds", "returns")
    return documents.select(
        "file_name",
        "received_at",
        "doc_class",
        F.concat_ws("-", prefix, sanitise_file_name(), suffix).alias("archive_name"),
        "text",
        F.md5("text").alias("text_md5"),
    )


def find_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Find documents with the same text as an earlier one, shuffling digests instead of text."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    file_digests = checkpoint(documents.select("file_name", "received_at", digest))
    originals = (
        file_digests.groupBy("digest")
        .agg(
            F.min(F.struct("received_at", "file_name")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    delay = seconds_between(F.col("original.received_at"), F.col("received_at"))
    return (
        lookup_join(file_digests, originals, "digest", how="inner")
        .filter("file_name <> original.file_name")
        .select(
            "file_name",
            F.col("original.file_name").alias("original_file"),
            "copies",
            delay.alias("delay_seconds"),
        )
    )

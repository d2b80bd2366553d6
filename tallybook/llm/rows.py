"""Shared helpers for building row keys and passing text batches to Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectorized code uses tens of bytes of memory per byte of text, so limit the size of each slice.
SLICE_BYTES = 2 << 20


def clean_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Build a ``key`` for joining results back to documents, even with null or duplicate ids."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64("text")), F.col("doc_id").cast("string")
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add a join ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def with_text(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Unnest :func:`to_keyed_rows` output, replacing ``text`` and updating ``n_chars`` if present."""
    row_schema = keyed_rows.schema["row"].dataType
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        text_changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(text_changed, length).otherwise(F.col("row.n_chars"))
        )
    return (
        keyed_rows.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` each, without splitting individual texts."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + slice_bytes, "right")
        )
        yield texts[start:stop]
        start = stop


def make_text_udf(
    return_type: str,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds a transform once per task and applies it to each text slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            yield from map(transform, iter_slices(texts, slice_bytes))

    return F.arrow_udf(process_batches, return_type)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

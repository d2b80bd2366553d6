"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    """key row spans score found fingerprint tokens template terms content rank bucket
    length blocks host path features probability vector odd.name""".split()
)


def table(spark, schema: dict, rows, num_partitions: int = 2):
    """Build a DataFrame from tuples, appending a column for each name in ``COLLIDING_COLUMNS``."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def documents(spark, rows, num_partitions: int = 2):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string()}, rows, num_partitions
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su tri vo wex"
) -> str:
    """Generate deterministic lowercase text in a synthetic language."""
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    ``text`` appears at the end of a very long document, in duplicate rows and with a null ID.
    The remaining rows have empty or null text.
    """
    return [
        (900, f"{generate_text(900, 60_000)} {text}"),
        (901, text),
        (901, text),
        (None, text),
        (902, ""),
        (903, None),
        (None, None),
    ]

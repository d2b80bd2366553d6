"""Every job and report as a function of ``(spark, data_dir)``.

``data_dir`` holds a read-only snapshot of the shop's data, one ``<table>.parquet`` per table.
A query that modifies tables writes to its own scratch tables under ``spark.checkpoint.dir``, so it
shows what the job would do to the snapshot. ``sql/`` contains the equivalent DuckDB queries.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tallybook.queries import accounts, billing, loading, parsing, receipts, streams


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (parsing, loading, billing, receipts, accounts, streams)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

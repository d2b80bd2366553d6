"""Validate parsed rows against a table's not-null and unique key constraints.

There are three load policies: accept or reject each file atomically (:func:`validate_files`), do
the same but stop at the first failure (:func:`validate_until_failure`), or validate row by row
(:func:`flag_existing_keys` and :func:`flag_duplicates`).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import first_matching_case, is_true
from tallybook.operators.contests import CLAIM_KEY, find_rejected_files
from tallybook.operators.joins import in_key_range, lookup_join, union_all
from tallybook.schemas import UNIQUE_KEYS
from tallybook.sources.scratch import checkpoint, materialize

_FILE_REPORT_COLUMNS = ["file_name", "target", "outcome", "rows_found", "faulty_rows"]


@dataclass(frozen=True)
class Batch:
    """Rows to load into one target table. Each file belongs to only one batch.

    Attributes:
        target: the target table's name.
        rows: parsed rows with ``file_name``, ``line_no``, ``fault`` and the key columns.
        stored: the table's existing rows.
        keys: the table's unique integer columns, primary key first.
        keys_per_file: require keys to be unique across files, but allow duplicates within a file.
    """

    target: str
    rows: DataFrame
    stored: DataFrame
    keys: Sequence[str]
    keys_per_file: bool = False

    @classmethod
    def into(cls, target: str, rows: DataFrame, stored: DataFrame) -> "Batch":
        """Create a batch using the target table's ``UNIQUE_KEYS``."""
        return cls(target, rows, stored, UNIQUE_KEYS[target])

    def prepared(self) -> "Batch":
        """Return a copy with ``rows`` materialized and ``stored`` pruned to their key ranges."""
        rows = materialize(self.rows)
        return replace(
            self, rows=rows, stored=self.stored.filter(in_key_range(rows, *self.keys))
        )


def validate_files(
    batches: Sequence[Batch], arrivals: DataFrame | None = None
) -> DataFrame:
    """Determine the load outcome of each file with rows. Rejected files do not block others.

    Files are processed in name order, or by ``received_at`` in ``arrivals`` if given. ``outcome``
    is the first match among ``faulty``, ``repeated_key`` (duplicated in the file), ``known_key``
    (already in the table), ``taken_key`` (used by an earlier accepted file) and ``loaded``.
    """
    conflicts = materialize(_find_key_conflicts(batches))

    violations = [batch.rows.filter("fault IS NOT NULL") for batch in batches]
    violations.append(conflicts.filter("held OR copies > 1"))
    invalid_files = union_all(df.select("file_name") for df in violations).distinct()
    claims = lookup_join(conflicts, invalid_files, "file_name", how="left_anti")
    order_by = ["file_name"]
    if arrivals is not None:
        order_by = ["received_at", "file_name"]
        claims = claims.join(arrivals.select(order_by), "file_name")
    rejected_files = find_rejected_files(
        claims, order_by, conflicts.count()
    ).withColumn("lost", F.lit("taken_key"))

    return (
        _summarise_files(batches, conflicts)
        .join(rejected_files, "file_name", "left")
        .withColumn("outcome", F.coalesce("refusal", "lost", F.lit("loaded")))
        .select(
            *_FILE_REPORT_COLUMNS,
            *_build_outcome_columns(F.coalesce("refusal", "lost")),
        )
    )


def validate_until_failure(batches: Sequence[Batch]) -> DataFrame:
    """Determine load outcomes in file name order, stopping at each target's first failure.

    A file with no faulty rows whose primary keys are all in the table is ``done``. Other files are
    ``loaded`` before the one that ``failed``, and ``waiting`` after it.
    """
    conflicts = materialize(_find_key_conflicts(batches))
    is_done = is_true(F.expr("faulty_rows = 0 AND stored_rows = rows_found"))
    files = checkpoint(_summarise_files(batches, conflicts).withColumn("done", is_done))

    # All files before the first failure load, so up to that point a key goes to its earliest file.
    pending = lookup_join(conflicts, files.filter("done"), "file_name", how="left_anti")
    first_file_per_key = pending.groupBy(CLAIM_KEY).agg(
        F.min("file_name").alias("leader")
    )
    rejected_files = (
        lookup_join(pending, first_file_per_key, *CLAIM_KEY)
        .filter("file_name > leader")
        .select("file_name", F.lit("taken_key").alias("lost"))
        .distinct()
    )
    files = files.join(rejected_files, "file_name", "left").withColumn(
        "refusal", F.coalesce("refusal", "lost")
    )
    first_failures = (
        files.filter("NOT done AND refusal IS NOT NULL")
        .groupBy("target")
        .agg(F.min("file_name").alias("stop"))
    )
    outcome = first_matching_case(
        "loaded",
        done=F.col("done"),
        failed=F.expr("file_name = stop"),
        waiting=F.expr("file_name > stop"),
    )
    # Safe to broadcast: first_failures has at most one row per batch.
    return (
        files.join(F.broadcast(first_failures), "target", "left")
        .withColumn("outcome", outcome)
        .select(
            *_FILE_REPORT_COLUMNS,
            *_build_outcome_columns(F.expr("if(outcome = 'failed', refusal, NULL)")),
        )
    )


def flag_existing_keys(
    rows: DataFrame, stored: DataFrame, key: str, fault: str
) -> DataFrame:
    """Set ``fault`` on otherwise valid rows whose ``key`` already exists in ``stored``."""
    existing_keys = stored.select(key).distinct().withColumn("known", F.lit(fault))
    return (
        lookup_join(rows, existing_keys, key)
        .withColumn("fault", F.coalesce("fault", "known"))
        .drop("known")
    )


def flag_duplicates(rows: DataFrame, key: str, fault: str) -> DataFrame:
    """Set ``fault`` on all but the first valid row per ``key``, preserving existing faults."""
    position = F.struct("file_name", "line_no")
    duplicate_keys = (
        rows.filter("fault IS NULL")
        .groupBy(key)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_fault = F.when(position != F.col("first_place"), fault)
    return (
        lookup_join(rows, duplicate_keys, key)
        .withColumn("fault", F.coalesce("fault", duplicate_fault))
        .drop("first_place", "copies")
    )


def _build_outcome_columns(rejection_reason: Column) -> list[Column]:
    return [
        F.expr("if(outcome = 'loaded', rows_found, 0) AS rows_loaded"),
        F.when(
            rejection_reason.isNotNull(), F.coalesce("first_fault", rejection_reason)
        ).alias("reason"),
    ]


def _find_key_conflicts(batches: Sequence[Batch]) -> DataFrame:
    """Return a row per file and duplicate key, plus one per file and existing (``held``) key.

    Conflicts are normally rare, and later conflict resolution processes only these rows.
    """
    claims, stored_keys, primary_key_spaces, space_offset = [], [], [], 0
    for batch in batches:
        stack_args = ", ".join(
            f"{space_offset + i}, {key}" for i, key in enumerate(batch.keys)
        )
        unpivot_sql = f"stack({len(batch.keys)}, {stack_args}) AS (space, key)"
        batch_claims = batch.rows.filter("fault IS NULL").selectExpr(
            "file_name", unpivot_sql
        )
        claims.append(batch_claims.distinct() if batch.keys_per_file else batch_claims)
        stored_keys.append(batch.stored.selectExpr(unpivot_sql))
        primary_key_spaces.append(space_offset)
        space_offset += len(batch.keys)
    all_claims = union_all(claims)
    key_counts = all_claims.groupBy(CLAIM_KEY).count()
    # Both conflict types use every column of key_counts, so Spark aggregates the claims only once.
    existing_keys = lookup_join(
        union_all(stored_keys), key_counts, *CLAIM_KEY, how="inner"
    ).distinct()
    conflicting_keys = union_all(
        [key_counts.filter("count > 1"), existing_keys.withColumn("held", F.lit(True))]
    )
    return (
        lookup_join(all_claims, conflicting_keys, *CLAIM_KEY, how="inner")
        .groupBy("file_name", *CLAIM_KEY, "held")
        .agg(F.count("*").alias("copies"))
        .withColumn("is_primary", F.col("space").isin(primary_key_spaces))
    )


def _summarise_files(batches: Sequence[Batch], conflicts: DataFrame) -> DataFrame:
    """Return per-file counts and any rejection reason (``refusal``) independent of other files."""
    rows = union_all(
        batch.rows.select(
            "file_name", "line_no", "fault", F.lit(batch.target).alias("target")
        )
        for batch in batches
    )
    fault_counts = rows.groupBy("file_name", "target", "fault").agg(
        F.count("*").alias("row_count"), F.min("line_no").alias("line_no")
    )
    by_file = union_all([fault_counts, conflicts]).groupBy("file_name")
    file_stats = by_file.agg(
        F.max("target").alias("target"),
        F.sum("row_count").alias("rows_found"),
        F.expr("sum(if(fault IS NULL, 0, row_count)) AS faulty_rows"),
        F.expr("min_by(fault, if(fault IS NULL, NULL, line_no)) AS first_fault"),
        F.expr("sum(if(held AND is_primary, copies, 0)) AS stored_rows"),
        F.expr("max(copies) > 1 AS repeats_key"),
        F.bool_or("held").alias("has_known_key"),
    )
    rejection_reason = first_matching_case(
        faulty=F.col("faulty_rows") > 0,
        repeated_key=F.col("repeats_key"),
        known_key=F.col("has_known_key"),
    )
    return file_stats.withColumn("refusal", rejection_reason)

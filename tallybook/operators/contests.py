"""Resolve unique key conflicts between files that load atomically, favouring earlier files.

A rejected file's keys remain available, so a file's outcome can depend on a long chain of earlier
files: of three registries that each overlap the next, the first and third load. Key claims are
range-partitioned by file order, and each task resolves, in order, the files that do not depend on
an earlier partition. Conflicting files are usually close in time, so few remain unresolved after
an iteration, and each iteration always resolves the first partition.
"""

from collections.abc import Sequence
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import lookup_join, union_all
from tallybook.sources.scratch import checkpoint

# A claim is a file's attempt to insert one value (`key`) into one unique column (`space`).
CLAIM_KEY = ["space", "key"]
CLAIMS_PER_TASK = 500_000

# A key's status when a file claims it. A file's status (`standing`) is the maximum over its keys.
_FREE, _IN_DOUBT, _TAKEN = range(3)


def find_rejected_files(
    claims: DataFrame,
    order_by: Sequence[str],
    max_claims: int,
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the ``file_name`` of each file that shares a key with an earlier accepted file.

    Args:
        claims: distinct rows of the ``CLAIM_KEY`` and ``order_by`` columns.
        order_by: the columns that define file processing order, ending with ``file_name``.
        max_claims: an upper bound on the number of claims, from a row count, to size partitions.
    """
    status = F.col("standing")
    rejected_dfs = []
    while (num_partitions := ceil(max_claims / claims_per_task)) > 1:
        partitioned_claims = (
            _find_conflicting_claims(claims, order_by)
            .repartitionByRange(num_partitions, *order_by, *CLAIM_KEY)
            .withColumn("range_no", F.spark_partition_id())
        )
        by_file = _resolve_partition_conflicts(partitioned_claims, order_by).groupBy(
            "file_name"
        )
        file_statuses = checkpoint(by_file.agg(F.max(status).alias("standing")))
        with_status = lookup_join(claims, file_statuses, "file_name", how="inner")
        unresolved = with_status.filter(status == _IN_DOUBT)
        accepted = with_status.filter(status == _FREE)
        conflicting = unresolved.join(
            accepted.select(CLAIM_KEY), CLAIM_KEY, "left_semi"
        )
        rejected = union_all(
            [file_statuses.filter(status == _TAKEN), conflicting]
        ).select("file_name")
        rejected_dfs.append(checkpoint(rejected.distinct()))
        remaining = lookup_join(
            unresolved, rejected_dfs[-1], "file_name", how="left_anti"
        )
        claims = checkpoint(remaining.select(*order_by, *CLAIM_KEY))
        max_claims = claims.count()

    single_partition = claims.repartition(1).selectExpr(
        "*", "true AS leads", "0 AS range_no"
    )
    rejected = _resolve_partition_conflicts(single_partition, order_by).filter(
        status == _TAKEN
    )
    return union_all([*rejected_dfs, rejected.select("file_name")])


def _find_conflicting_claims(claims: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return claims on keys shared by multiple files; ``leads`` flags the earliest per key."""
    conflicts = (
        claims.groupBy(CLAIM_KEY)
        .agg(
            F.min(F.struct(*order_by)).alias("leader"), F.count("*").alias("claimants")
        )
        .filter("claimants > 1")
    )
    return lookup_join(claims, conflicts, *CLAIM_KEY, how="inner").select(
        *claims.columns, F.expr("file_name = leader.file_name AS leads")
    )


def _resolve_partition_conflicts(
    partitioned_claims: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Compute each file's status (``standing``) in every partition that contains its claims."""

    def resolve_partition(batches):
        claims = chain.from_iterable(batch.to_pylist() for batch in batches)
        key_statuses, file_statuses = {}, {}
        for file_name, file_claims in groupby(claims, itemgetter("file_name")):
            claim_statuses = {}
            for claim in file_claims:
                key = claim["space"], claim["key"]
                claim_statuses[key] = key_statuses.setdefault(
                    key, _FREE if claim["leads"] else _IN_DOUBT
                )
            # A partition's first file may span the previous partition and be rejected there.
            maybe_partial = not file_statuses and claim["range_no"] > 0
            status = file_statuses[file_name] = max(claim_statuses.values())
            if status != _TAKEN:
                is_accepted = status == _FREE and not maybe_partial
                key_statuses.update(
                    dict.fromkeys(claim_statuses, _TAKEN if is_accepted else _IN_DOUBT)
                )
        if file_statuses:
            yield pa.record_batch(
                {"file_name": [*file_statuses], "standing": [*file_statuses.values()]}
            )

    return (
        partitioned_claims.sortWithinPartitions(*order_by)
        .select("file_name", *CLAIM_KEY, "leads", "range_no")
        .mapInArrow(resolve_partition, "file_name string, standing bigint")
    )

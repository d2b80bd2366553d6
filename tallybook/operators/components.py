"""Connected components for graphs of any size and diameter.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): each node is merged into its lowest-hash neighbour, which removes
a constant fraction of the nodes per iteration, even in a path graph. Once the edge count is within
the per-task limit, union-find labels the remaining graph.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import lookup_join
from tallybook.sources.scratch import checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected edge list with two columns of the same type.

    Returns ``node`` and ``component``, an arbitrary representative node of the same component.
    Nodes with only self-loops are excluded.
    """
    edges = edges.toDF("node", "other")
    contractions = []
    for seed in count():
        edges = checkpoint(_normalise_edges(edges))
        if edges.count() <= edges_per_task:
            break
        contractions.append(checkpoint(_find_min_neighbours(edges, seed)))
        for endpoint in edges.columns:
            edges = _relabel(edges, endpoint, contractions[-1])

    labels = _union_find(edges)
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", checkpoint(labels))
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node <> other")
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )

    min_endpoint = F.least(build_sort_key("node"), build_sort_key("other"))
    return (
        edges.select(
            min_endpoint.alias("lower"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    return (
        lookup_join(df, labels.toDF(column, "label"), column)
        .withColumn(column, F.coalesce("label", column))
        .select(df.columns)
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        parents, schema = {}, None

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            schema = batch.schema
            for node, neighbour in zip(*batch.to_pydict().values()):
                parents[find_root(node)] = find_root(neighbour)
        if parents:
            yield pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

    return (
        edges.repartition(1)
        .mapInArrow(label_components, edges.schema)
        .toDF("node", "component")
    )

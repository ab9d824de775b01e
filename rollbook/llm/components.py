"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Edges are only aggregated or used in lookup joins, so those of a high-degree node can be spread
across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every node except each component's minimum id.

    ``pairs`` is an undirected edge list with two id columns. Duplicate edges and edges with a null
    id are ignored.
    """
    left, right = map(F.col, pairs.columns)
    edges = materialize(
        pairs.filter(left != right)
        .select(
            F.greatest(left, right).alias("child"), F.least(left, right).alias("parent")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(key_col)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = lookup(edges, _min_parents(edges, "parent"), ["parent"])
    return joined.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, _min_parents(edges, "child"), ["child"], "inner")
    return joined.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.expr("stack(2, child, true, parent, false) AS (node, is_child)")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.filter("is_child AND n > 1").count() == 0

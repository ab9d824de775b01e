"""Reachability in directed graphs that may be deep and contain cycles or high-degree nodes."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import ManyToManyJoin, lookup, semi_join, union_all
from rollbook.sources.scratch import materialize

# Number of frontier expansions between materializations of newly found paths.
_STRIDES_PER_PASS = 4
# A node gets shortcut edges only if that adds at most this many per incident edge.
_MAX_SHORTCUTS_PER_EDGE = 2


def shortest_paths(
    edges: DataFrame, graph_keys: Sequence[str] = (), origins: DataFrame | None = None
) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    ``edges`` has ``source``, ``target`` and the ``graph_keys`` columns, which identify independent
    graphs. ``origins`` restricts the source nodes; by default all are included.

    Each iteration expands only the previous frontier and materializes only new or shorter paths.
    Joins on high-degree nodes are spread across tasks. After every iteration but the first,
    shortcut edges of twice the length are added across nodes where that is cheap. A shallow graph
    therefore needs no shortcuts, and a long chain takes a logarithmic number of iterations
    regardless of high-degree nodes elsewhere.
    """
    pair_keys = [*graph_keys, "source", "target"]
    direct_edges = edges.select(*pair_keys).filter("source != target").distinct()
    all_edges = longest_edges = materialize(direct_edges.withColumn("hops", F.lit(1)))
    known_paths = frontier = (
        all_edges if origins is None else semi_join(all_edges, origins, pair_keys[:-1])
    )
    edge_join = ManyToManyJoin(_as_outgoing(all_edges), [*graph_keys, "_via"])
    for iteration in count(1):
        candidates = []
        for _ in range(_STRIDES_PER_PASS):
            frontier = _min_hops_per_pair(
                edge_join.pairs(_as_incoming(frontier)), pair_keys
            )
            candidates.append(frontier)
        improved = materialize(_find_improved_paths(known_paths, candidates, pair_keys))
        known_paths = known_paths.unionByName(improved.drop("open"))
        frontier = improved.filter("open").drop("open")
        if frontier.isEmpty():
            return materialize(
                known_paths.groupBy(*pair_keys).agg(F.min("hops").alias("hops"))
            )
        if iteration > 1:
            longest_edges = materialize(
                _build_shortcut_edges(longest_edges, graph_keys)
            )
            all_edges = all_edges.unionByName(longest_edges)
            edge_join = ManyToManyJoin(_as_outgoing(all_edges), [*graph_keys, "_via"])


def _as_incoming(paths: DataFrame) -> DataFrame:
    return paths.withColumnRenamed("target", "_via")


def _as_outgoing(paths: DataFrame) -> DataFrame:
    return paths.withColumnsRenamed({"source": "_via", "hops": "_further"})


def _min_hops_per_pair(joined_paths: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    hops = F.min(F.col("hops") + F.col("_further")).alias("hops")
    return joined_paths.filter("source != target").groupBy(*pair_keys).agg(hops)


def _find_improved_paths(
    known_paths: DataFrame, candidates: Sequence[DataFrame], pair_keys: Sequence[str]
) -> DataFrame:
    """Return new or shorter paths, marking as ``open`` those found only by the last expansion."""
    previous = known_paths.withColumn("old", F.col("hops"))
    expanded = [
        paths.withColumn("extended", F.col("hops")) for paths in candidates[:-1]
    ]
    return (
        union_all([previous, *expanded, candidates[-1]])
        .groupBy(*pair_keys)
        .agg(*[F.min(name).alias(name) for name in ("hops", "old", "extended")])
        .filter("NOT hops <=> old")
        .select(*pair_keys, "hops", F.expr("NOT hops <=> extended").alias("open"))
    )


def _build_shortcut_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Merge consecutive edges into shortcuts across nodes with a low in-degree * out-degree."""
    node_keys = [*graph_keys, "_via"]
    edges_by_node = union_all([_as_incoming(edges), _as_outgoing(edges)]).groupBy(
        *node_keys
    )
    in_degree = F.count("source").cast("double")
    out_degree = F.count("target")
    eligible_nodes = edges_by_node.agg(
        (
            in_degree * out_degree <= _MAX_SHORTCUTS_PER_EDGE * (in_degree + out_degree)
        ).alias("cheap")
    ).filter("cheap")
    outgoing = lookup(_as_outgoing(edges), eligible_nodes, node_keys, "semi")
    return _min_hops_per_pair(
        _as_incoming(edges).join(outgoing, node_keys), [*graph_keys, "source", "target"]
    )

"""Traversal of chains: graphs in which each node has at most one successor.

Chains may merge, be long, or end in a cycle. ``links`` has one row per ``node``, with its
``weight`` and its ``next`` node, which is either null or present as a ``node``. All traversals use
pointer jumping: each pass advances every node's pointer to its target's pointer, so the number of
passes is logarithmic in the length of the longest chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.graphs import shortest_paths
from rollbook.operators.joins import flag_matches, lookup, union_all
from rollbook.operators.ordering import with_preceding_totals
from rollbook.sources.scratch import materialize

# Jumps per pass. Three jumps share one lookup table and multiply the distance covered by four.
_JUMPS_PER_PASS = 3


def _as_jump_table(walks: DataFrame) -> DataFrame:
    """Key the walks by start node, so other walks can join on their current node (``at``)."""
    state = F.struct(*[column for column in walks.columns if column != "node"])
    return walks.select(F.col("node").alias("at"), state.alias("ahead"))


def _run_pointer_jumping(links: DataFrame) -> list[DataFrame]:
    """Return each walk's state after 1, 4, 16, ... links, until all finite walks have ended."""
    weights = links.select(F.col("node").alias("next"), "weight")
    walks = lookup(links.drop("weight"), weights, ["next"]).select(
        "node",
        F.coalesce("next", "node").alias("at"),
        F.col("next").isNotNull().cast("bigint").alias("depth"),
        zero_if_null("weight").cast("bigint").alias("total"),
        F.col("next").isNull().alias("ended"),
    )
    passes = [materialize(walks)]
    while True:
        walks = passes[-1].filter(~F.col("ended"))
        for _ in range(_JUMPS_PER_PASS):
            walks = lookup(walks, _as_jump_table(passes[-1]), ["at"], "inner").select(
                "node",
                "ahead.at",
                (F.col("depth") + F.col("ahead.depth")).alias("depth"),
                (F.col("total") + F.col("ahead.total")).alias("total"),
                "ahead.ended",
            )
        max_hops = (_JUMPS_PER_PASS + 1) ** len(passes)
        passes.append(materialize(passes[-1].filter("ended").unionByName(walks)))
        # Any finite chain that has not ended yet must contain a node at depth max_hops - 1.
        if (
            passes[-1]
            .filter(F.col("ended") & (F.col("depth") == max_hops - 1))
            .isEmpty()
        ):
            return passes


def follow_links(links: DataFrame) -> DataFrame:
    """Walk from every node to the end of its chain.

    Returns the ``last`` node, the ``depth`` in links and the ``total`` weight of the nodes reached.
    All three are null if the chain leads into a cycle, which is flagged by ``endless``.
    """
    ended = F.col("ended")
    return _run_pointer_jumping(links)[-1].select(
        "node",
        F.when(ended, F.col("at")).alias("last"),
        F.when(ended, F.col("depth")).alias("depth"),
        F.when(ended, F.col("total")).alias("total"),
        (~ended).alias("endless"),
    )


def find_cycles(links: DataFrame) -> DataFrame:
    """Return every node whose chain leads into a cycle.

    ``ring`` identifies the cycle by its minimum node, and ``on_ring`` flags the cycle's members.
    """
    walks = links.dropna(subset="next").select(
        "node", F.col("next").alias("at"), F.col("next").alias("lowest")
    )
    num_targets = None
    while True:
        jump_table = _as_jump_table(walks.drop("lowest_before"))
        walks = walks.withColumn("lowest_before", F.col("lowest"))
        for _ in range(_JUMPS_PER_PASS):
            min_node = F.least("lowest", "ahead.lowest").alias("lowest")
            walks = lookup(walks, jump_table, ["at"], "inner")
            walks = walks.select("node", "ahead.at", min_node, "lowest_before")
        walks = materialize(walks)
        # The inner join drops walks that end. The set of nodes the others point to shrinks with
        # each pass, until only cycle nodes remain.
        prev_num_targets = num_targets
        num_targets, num_updated = walks.agg(
            F.count_distinct("at"), F.count_if(F.col("lowest") < F.col("lowest_before"))
        ).first()
        if not num_targets or (num_targets == prev_num_targets and not num_updated):
            break
    cycles = lookup(walks, _as_jump_table(walks), ["at"], "inner")
    cycles = cycles.select("node", F.col("ahead.lowest").alias("ring"))
    return flag_matches(
        cycles, walks.select(F.col("at").alias("node")), ["node"], "on_ring"
    )


def walk_until(links: DataFrame, starts: DataFrame, stops: DataFrame) -> DataFrame:
    """Walk from each start until the chain ends or the next node is one of the walker's stops.

    ``starts`` and ``stops`` are distinct pairs of ``walker`` and ``node``. Each start gets the
    columns of ``follow_links``; a zero-length walk has its start as its ``last`` node.

    Walks are not expanded node by node, which would cost O(walkers * depth). Instead, the chains
    are decomposed into paths so that any walk crosses only a few, and the nearest stop on a path is
    found by sorting stops and path transitions by depth.
    """
    path_nodes = _decompose_paths(_unroll_cycles(links))
    nodes_by_id = path_nodes.select(F.col("node.id").alias("node"), "path", "depth")
    transitions = lookup(starts, _path_transitions(path_nodes), ["node"], "inner")
    stop_nodes = lookup(stops, nodes_by_id, ["node"], "inner").withColumn(
        "is_stop", F.lit(True)
    )
    # At equal depth a transition sorts before a stop, as it can only reach stops nearer to the end.
    nearest_stops = with_preceding_totals(
        union_all([transitions.withColumn("is_stop", F.lit(False)), stop_nodes]),
        ["walker", "path"],
        ["depth", "is_stop"],
        {"halt_depth": (F.max, F.when(F.col("is_stop"), F.col("depth") + 1))},
    )
    halt_path = F.when(F.col("halt_depth") == F.col("depth"), F.col("from_path"))
    halt_position = F.struct(
        F.col("halt_depth").alias("depth"), F.coalesce(halt_path, "path").alias("path")
    )
    halts = (
        nearest_stops.filter(~F.col("is_stop") & F.col("halt_depth").isNotNull())
        .groupBy("walker", "node")
        .agg(F.max(halt_position).alias("halt"))
        .select("walker", "node", "halt.*")
    )
    nodes_by_position = path_nodes.select(
        "path", "depth", F.struct("node", "depth", "total").alias("halt")
    )
    halts = lookup(halts, nodes_by_position, ["path", "depth"], "inner").select(
        "walker", "node", "halt"
    )

    first_lap_nodes = path_nodes.filter(F.col("node.lap") == 0).withColumn(
        "node", F.col("node.id")
    )
    walks = lookup(
        starts.join(halts, ["walker", "node"], "left"),
        first_lap_nodes,
        ["node"],
        "inner",
    )
    terminates = F.col("halt").isNotNull() | (F.col("end.lap") == 0)
    return walks.select(
        "walker",
        "node",
        F.when(terminates, F.coalesce("halt.node.id", "end.id")).alias("last"),
        F.when(terminates, F.col("depth") - zero_if_null("halt.depth")).alias("depth"),
        F.when(terminates, F.col("total") - zero_if_null("halt.total")).alias("total"),
        (~terminates).alias("endless"),
    )


def _unroll_cycles(links: DataFrame) -> DataFrame:
    """Unroll each cycle into two acyclic laps, so a walk from any node visits the whole cycle.

    Nodes become structs of ``id`` and ``lap``. A walk that completes lap 1 would never terminate
    in the original graph.
    """

    def with_lap(node_col: str, lap: Column) -> Column:
        return F.when(
            F.col(node_col).isNotNull(),
            F.struct(F.col(node_col).alias("id"), lap.alias("lap")),
        )

    cycle_nodes = find_cycles(links).filter("on_ring").select("node", "ring")
    laps = F.sequence(F.lit(0), F.col("ring").isNotNull().cast("int"))
    next_lap = F.col("lap") + F.col("node").eqNullSafe(F.col("ring")).cast("int")
    unrolled = links.join(cycle_nodes, "node", "left").withColumn(
        "lap", F.explode(laps)
    )
    return materialize(
        unrolled.select(
            with_lap("node", F.col("lap")).alias("node"),
            F.when(next_lap <= 1, with_lap("next", next_lap)).alias("next"),
            "weight",
        )
    )


def _decompose_paths(links: DataFrame) -> DataFrame:
    """Compute ``end``, ``depth``, ``total`` and ``path`` for each node of acyclic ``links``.

    This is a long-path decomposition: a path is identified by the deepest node whose chain runs
    through it. A walk that leaves a path enters a longer one, so it crosses only a few. A single
    long chain is a single path.
    """
    *intermediate_passes, final_pass = _run_pointer_jumping(links)
    deepest = final_pass.select("node", F.struct("depth", "node").alias("deepest"))
    for walks in intermediate_passes:
        targets = walks.select(F.col("node").alias("from"), F.col("at").alias("to"))
        propagated = deepest.withColumns(
            {"to": F.col("node"), "nodes": F.array("node")}
        )
        for _ in range(_JUMPS_PER_PASS):
            propagated = lookup(
                propagated.withColumnRenamed("to", "from"), targets, ["from"], "inner"
            )
            propagated = propagated.withColumn(
                "nodes", F.array_append("nodes", F.col("to"))
            ).drop("from")
        deepest = (
            propagated.select(F.explode("nodes").alias("node"), "deepest")
            .groupBy("node")
            .agg(F.max("deepest").alias("deepest"))
        )
    return materialize(
        final_pass.select("node", F.col("at").alias("end"), "depth", "total")
        .join(links.select("node", "next"), "node")
        .join(deepest.select("node", F.col("deepest.node").alias("path")), "node")
    )


def _path_transitions(path_nodes: DataFrame) -> DataFrame:
    """Return each start ``node``'s first link and every later link that changes paths.

    A link is described by the ``from_path`` and ``depth`` it leaves and the ``path`` it enters.
    """
    next_paths = path_nodes.select(F.col("node").alias("next"), "path")
    edges = lookup(
        path_nodes.withColumnRenamed("path", "from_path"), next_paths, ["next"], "inner"
    )
    exits = edges.filter(F.col("from_path") != F.col("path"))
    exits = exits.select(
        F.col("from_path").alias("path"), F.col("node").alias("target")
    )
    sources = edges.select(F.col("node").alias("source"), "path")
    reachable_exits = shortest_paths(lookup(sources, exits, ["path"], "inner")).drop(
        "hops"
    )
    routes = reachable_exits.unionByName(
        sources.select("source", F.col("source").alias("target"))
    )
    outgoing_edges = edges.select(
        F.col("node").alias("target"), "from_path", "depth", "path"
    )
    return lookup(
        routes.filter(F.col("source.lap") == 0), outgoing_edges, ["target"], "inner"
    ).select(F.col("source.id").alias("node"), "from_path", "depth", "path")

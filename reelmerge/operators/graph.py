"""Pointer jumping and connected components. Both take a number of iterations logarithmic in the path length.

Nodes are non-null values of any orderable type, such as a struct. Every join has one side with a
single row per node, so adaptive query execution can split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmerge.operators.frames import union_all
from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import materialize


def find_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``next`` edges, one per node, to the terminal node (``end``) that has no successor.

    ``hops`` is the path length. Both ``end`` and ``hops`` are null for a path that is in or enters a cycle.
    Each iteration doubles the reach of every unfinished path by pointer jumping.
    """
    initial_paths = successors.select(
        "node",
        "next",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    active_paths = materialize(initial_paths, "walks")
    finished_paths = []
    while True:
        progress = Observation()
        counts = F.count_if("ended").alias("ended"), F.count_if(~F.col("ended")).alias(
            "unfinished"
        )
        extended = materialize(
            _jump_pointers(
                active_paths, union_all([active_paths, *finished_paths])
            ).observe(progress, *counts),
            "walks",
        )
        finished_paths.append(extended.filter("ended"))
        active_paths = extended.filter(~F.col("ended"))
        # Every unfinished acyclic chain finishes at least one path per iteration, so only cycles can stall.
        if progress.get["ended"] == 0 or progress.get["unfinished"] == 0:
            break
    resolved = union_all(finished_paths).select(
        "node", F.col("next").alias("end"), "hops"
    )
    return union_all([resolved, active_paths.select("node")])


def _jump_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path by the path starting at its ``next`` node, or mark it as ended if there is none."""
    next_paths = all_paths.select(
        *[F.col(name).alias(f"ahead_{name}") for name in all_paths.columns]
    )
    return active_paths.join(
        next_paths, F.col("next") == F.col("ahead_node"), "left"
    ).select(
        "node",
        F.coalesce("ahead_next", "next").alias("next"),
        (F.col("hops") + F.coalesce("ahead_hops", F.lit(0))).alias("hops"),
        F.coalesce("ahead_ended", F.lit(True)).alias("ended"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``a`` - ``b`` edges with the smallest node in its component, as ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its root.
    """
    input_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    input_edges = materialize(input_edges.distinct(), "links")
    is_self_loop = F.col("high") == F.col("low")
    edges = input_edges.filter(~is_self_loop)
    while True:
        unconverged = Observation()
        min_neighbours = _find_min_neighbours(edges).observe(
            unconverged, F.count_if("unsettled").alias("nodes")
        )
        min_neighbours = materialize(min_neighbours, "lowest")
        if unconverged.get["nodes"] == 0:
            break
        edges = materialize(_small_star(_large_star(edges, min_neighbours)), "edges")
    self_loops = input_edges.filter(is_self_loop).select(
        F.col("low").alias("node"), F.col("low").alias("root")
    )
    return (
        min_neighbours.select("node", "root")
        .union(self_loops)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, flagging nodes that are neither a star centre nor a leaf."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("root")),
        F.struct(F.col("low").alias("node"), F.col("low").alias("root")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.count("*").alias("degree"))
        .select(
            "node",
            "root",
            ((F.col("root") < F.col("node")) & (F.col("degree") > 1)).alias(
                "unsettled"
            ),
        )
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(min_neighbours, F.col("low") == F.col("node")).select(
        "high", F.col("root").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )

"""Near-duplicate document detection using bottom-k sketches of a single hash function.

1. Sketch each document as its k smallest shingle hashes. Texts with the same words collapse into one *node*.
2. Apply a prefix filter: similar nodes share most of their sketch values, and so one of the rarest few.
   Only those enter the inverted index, which excludes boilerplate and widely quoted passages.
3. Pick a *leader* per posting list, and merge lists with the same leader into a candidate cluster (``circle``).
   Near-duplicates share many lists but few clusters, and any two nodes that share a list share a cluster.
4. Each task counts the overlaps between a cluster's sketches and filters pairs by the union-sketch
   estimate. It returns the connected components of the passing pairs, so pairs are never shuffled.
5. Join texts only to these candidate groups, deduplicated across tasks, and verify them by exact Jaccard.
6. Split oversized clusters into blocks that each include the leader, which resolves a near-duplicate
   group of any size. Members that are still unconnected are compared in block pairs; see ``crowds``.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.llm.arrays import RollingHash, iter_batch_slices
from reelmerge.llm.crowds import (
    MAX_BLOCK_LOAD,
    hash_to_block,
    required_blocks,
    assign_comparison_tasks,
    reduce_skewed_clusters,
)
from reelmerge.llm.rows import ROW_KEY_TYPE, row_key, temp_column_name
from reelmerge.llm.shingles import (
    SKETCH_SCHEMA,
    Resemblance,
    SketchFilter,
    group_by_exact_jaccard,
    passes_parity_filter,
    sketch_texts,
)
from reelmerge.operators.graph import connected_components
from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import materialize

MAX_BLOCK_MEMBERS = 512


def near_duplicate_groups(
    docs: DataFrame,
    rule: Resemblance = Resemblance(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``
    (whether the row has that id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle. Null texts and texts without words never match. Neither do rows with a null id, which
    are kept with a null ``component_id``. Rows that share an id are matched independently by text.
    Other columns are ignored, and empty input gives empty output. Matches are verified on the words of
    the full texts rather than hashes, so there are no false positives. ``block_members`` only affects task size.
    """
    return _assign_components(docs, rule, block_members).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each of the ``near_duplicate_groups``.

    Identical rows are deduplicated even if they have no words or no id.
    """
    kept = _assign_components(docs, rule, MAX_BLOCK_MEMBERS).filter("kept")
    # A group has multiple kept rows only when its smallest id is duplicated.
    unmatched_key = F.when(
        (F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("key")
    )
    key_col = temp_column_name()
    keys = (
        kept.groupBy("component_id", unmatched_key)
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(keys, key_col, "semi")
        .drop(key_col)
    )


def exclude_near_duplicate_runs(
    runs: DataFrame, docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Filter out ``runs`` whose document (``key``) may be a duplicate or near-duplicate of their ``source``.

    Removing the text a near-duplicate shares with its original would leave a fragment that no longer
    matches anything. Document pairs are checked with ``passes_parity_filter`` to avoid shuffling text,
    so a pair just below the threshold may also be treated as near-duplicates.
    """

    @F.arrow_udf("boolean")
    def may_be_similar(target: pa.Array, source: pa.Array) -> pa.Array:
        signatures = pa.Table.from_struct_array(pa.concat_arrays([target, source]))
        rows = np.arange(len(target))
        return pa.array(
            passes_parity_filter(signatures, rows, rows + len(target), rule)
        )

    def join_both_sides(pairs: DataFrame, suffix: str, value: Column) -> DataFrame:
        for side in sides:
            pairs = lookup_join(
                pairs,
                signatures.select(
                    F.col("key").alias(side), value.alias(f"{side}_{suffix}")
                ),
                [side],
            )
        return pairs

    runs = materialize(runs, "runs")
    sides = ["key", "source"]
    pairs = materialize(
        runs.filter(F.col("key") != F.col("source")).select(*sides).distinct(), "pairs"
    )
    referenced_keys = pairs.select(F.explode(F.array(*sides)).alias("key")).distinct()
    signatures = (
        _build_sketches(docs, rule)
        .select("key", "n_shingles", "parities")
        .dropDuplicates(["key"])
    )
    signatures = materialize(
        signatures.join(referenced_keys, "key", "semi"), "parities"
    )

    smaller = F.least("key_size", "source_size")
    larger = F.greatest("key_size", "source_size")
    candidates = join_both_sides(pairs, "size", F.col("n_shingles")).filter(
        100 * smaller >= rule.percent * larger
    )
    similar = join_both_sides(candidates, "set", F.struct("n_shingles", "parities"))
    similar = similar.withColumn(
        "alike", may_be_similar.asNondeterministic()("key_set", "source_set")
    ).filter("alike")
    return lookup_join(runs, similar.select(*sides), sides, "anti")


def _assign_components(
    docs: DataFrame, rule: Resemblance, block_members: int
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    sketches = _build_sketches(docs, rule)
    is_eligible = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    sketches = materialize(
        sketches.withColumn("digest", F.when(is_eligible, F.col("digest"))), "sketches"
    )
    nodes = (
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("sketch").alias("sketch"),
            F.first("parities").alias("parities"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = materialize(
        _build_candidate_clusters(nodes, rule, block_members), "circles"
    )
    candidates = materialize(
        nodes.drop("digest").join(members.select("node"), "node", "semi"), "candidates"
    )
    node_texts = (
        lookup_join(texts, candidates.select("key", "node"), ["key"])
        .dropDuplicates(["node"])
        .drop("key")
    )
    roots = _connect_similar_nodes(
        members,
        candidates.drop("key"),
        materialize(node_texts, "candidate-texts"),
        rule,
    )

    node_roots = nodes.join(roots, "node", "left")
    node_roots = node_roots.select(
        "digest",
        F.col("key.doc_id").alias("first_id"),
        F.coalesce("root", "node").alias("root"),
    )
    min_ids = node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_by_digest = lookup_join(node_roots, min_ids, ["root"]).select(
        "digest", "component_id"
    )
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("component_id", doc_id)
    return lookup_join(sketches, components_by_digest, ["digest"], "left").select(
        "key",
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def _build_sketches(docs: DataFrame, rule: Resemblance) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        **sketch_texts(batch["text"][rows], rule, hasher),
                    }
                )

    return docs.select(row_key().alias("key"), "text").mapInArrow(
        sketch_batches, f"key {ROW_KEY_TYPE}, {SKETCH_SCHEMA}"
    )


def _build_inverted_index(nodes: DataFrame, rule: Resemblance) -> DataFrame:
    """Index each node by its rarest sketch values. ``own`` counts the values unique to the node.

    Prefix filter: a node that must share ``min_overlap`` values shares at least one outside its
    ``min_overlap - 1`` most frequent. Most nodes have only unique values in that prefix and are not indexed.
    """
    sketch_values = nodes.select(
        "node", F.size("sketch").alias("retained"), F.explode("sketch").alias("value")
    )
    shared_values = (
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    node_window = Window.partitionBy("node")
    min_overlap = F.ceil(F.col("retained") * rule.min_shared / rule.sketch_size)
    frequency_rank = F.row_number().over(
        node_window.orderBy(F.desc("holders"), F.desc("value"))
    )
    return (
        lookup_join(sketch_values, shared_values, ["value"])
        .withColumns(
            {
                "place": frequency_rank,
                "own": F.col("retained") - F.count("*").over(node_window),
            }
        )
        .filter(F.col("place") >= min_overlap)
        .select("value", "node", "own")
    )


def _build_candidate_clusters(
    nodes: DataFrame, rule: Resemblance, block_members: int
) -> DataFrame:
    """Merge posting lists by leader (``circle``), returning each cluster's nodes and their block ``load``."""
    postings = materialize(_build_inverted_index(nodes, rule), "lists")
    # The node with the fewest unique values is most likely the original that the others were copied from.
    leader = F.min(F.struct("own", "node"))["node"]
    leaders = postings.groupBy("value").agg(
        leader.alias("circle"), F.count("*").alias("n")
    )
    members = (
        lookup_join(postings, leaders.filter("n > 1"), ["value"])
        .select("circle", "node")
        .distinct()
    )
    load = F.greatest("n_shingles", F.lit(MAX_BLOCK_LOAD // block_members))
    return members.join(nodes.select("node", "n_shingles", load.alias("load")), "node")


def _connect_similar_nodes(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Map each ``node`` that has a match to the ``root`` of its connected component in the similarity graph."""
    node = F.col("node")
    cluster = F.col("circle")
    n_blocks = F.col("blocks")
    block_counts = members.groupBy(cluster).agg(
        required_blocks(F.sum("load")).alias("blocks")
    )
    sized_members = materialize(
        lookup_join(members, block_counts, ["circle"]), "circles"
    )
    block_ids = F.when(node == cluster, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(hash_to_block(n_blocks))
    )
    assignments = sized_members.select(
        cluster, node, node.alias("root"), F.explode(block_ids).alias("block")
    )
    candidates = _screen(
        assignments.withColumn("task", F.array("block", "block")), sketches, rule
    )
    roots = connected_components(_confirm(candidates, texts, rule))

    skewed_members = sized_members.filter((n_blocks > 1) & (node != cluster)).drop(
        "blocks"
    )
    if skewed_members.isEmpty():
        return roots
    skewed_members = skewed_members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", node)
    )
    candidates = _screen(
        assign_comparison_tasks(reduce_skewed_clusters(skewed_members, texts, rule)),
        sketches,
        rule,
    )
    return (
        roots
        if candidates.isEmpty()
        else connected_components(_confirm(candidates, texts, rule).union(roots))
    )


def _screen(
    assignments: DataFrame, sketches: DataFrame, rule: Resemblance
) -> DataFrame:
    """Find candidate groups whose sketches suggest matches between different roots.

    Returns each member's ``group``, ``node`` and ``root``, where ``group`` is a digest of the members.
    A task with two blocks only compares pairs across the blocks.
    """

    def screen_task(task: pa.Table) -> pa.Table:
        task = task.sort_by("node")
        nodes, roots, blocks = (
            task[name].to_numpy() for name in ("node", "root", "block")
        )
        sides = nodes if len(set(task["task"][0].as_py())) == 1 else blocks
        groups = SketchFilter(task, rule).groups(
            (roots[:, None] != roots) & (sides[:, None] < sides)
        )
        group_ids = pa.array(
            [hashlib.sha256(nodes[rows]).digest()[:16] for rows in groups], pa.binary()
        )
        rows = np.concatenate([np.empty(0, int), *groups])
        group_indices = np.arange(len(groups))
        group_ids = group_ids.take(
            np.repeat(group_indices, np.fromiter(map(len, groups), int))
        )
        return pa.table({"group": group_ids, "node": nodes[rows], "root": roots[rows]})

    tasks = assignments.hint("merge").join(sketches, "node").groupBy("circle", "task")
    return materialize(
        tasks.applyInArrow(
            screen_task, "group binary, node bigint, root bigint"
        ).distinct(),
        "suspects",
    )


def _confirm(candidates: DataFrame, texts: DataFrame, rule: Resemblance) -> DataFrame:
    """Verify each group by exact Jaccard, returning edges (``a``, ``b``) that span its connected components."""

    def verify_group(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        representatives = nodes[
            group_by_exact_jaccard(
                group["text"].combine_chunks(), group["root"].to_numpy(), rule
            )
        ]
        return pa.table({"a": nodes, "b": representatives}).filter(
            nodes != representatives
        )

    return (
        candidates.join(texts, "node")
        .groupBy("group")
        .applyInArrow(verify_group, "a bigint, b bigint")
    )

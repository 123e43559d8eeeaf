"""Skew handling for candidate clusters that are too large for one task and span multiple connected components.

Pages built from the same template all share MinHash values, but few of them are near-duplicates.
Comparing all block pairs in such a cluster is quadratic, so *skewed* clusters are reduced first.

1. **Pruning** is exact. A match across components can only come from shingles found in multiple components.
   A set of ``size`` shingles with ``shared`` such shingles cannot match any set larger than its
   ``reach``, ``shared * (100 + percent) / percent - size``. This eliminates pages with unique content.
2. **LSH banding** handles pages that recombine the same passages. Members get additional MinHash values
   from other permutations of the same hashes, and those that agree on a whole *band* form a new cluster.
   Wider bands give smaller clusters but require more bands, so the width is chosen by estimated cost.

Each member row has a ``circle`` (cluster ID), a ``node``, the ``root`` of its known component,
``n_shingles`` and a ``load``. The load capacity of a block is ``MAX_BLOCK_LOAD``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.llm.arrays import RollingHash, to_list_array, mix64, iter_batch_slices
from reelmerge.llm.shingles import VALUES_PER_BATCH, Resemblance, iter_shingle_sets
from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import materialize

MAX_BLOCK_LOAD = 1 << 20
# A cluster is skewed if it has more than this many blocks outside its largest component.
SKEW_THRESHOLD_BLOCKS = 4
# Each pass can prune members whose only possible matches were pruned in the previous pass.
PRUNING_PASSES = 3
BAND_WIDTHS = (4, 6, 8, 12, 16)


def required_blocks(load: Column) -> Column:
    return F.ceil(load / MAX_BLOCK_LOAD).cast("int")


def hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("circle", "node"), num_blocks).cast("int")


def reduce_skewed_clusters(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Prune and split the skewed clusters in ``members``. ``texts`` must have one ``text`` per ``node``."""
    unskewed, skewed = _separate_skewed_clusters(members)
    for _ in range(PRUNING_PASSES):
        if (
            skewed.isEmpty()
            or (
                prunable := materialize(
                    find_prunable_members(skewed, texts, rule), "ruled-out"
                )
            ).isEmpty()
        ):
            break
        newly_unskewed, skewed = _separate_skewed_clusters(
            skewed.join(prunable, ["circle", "node"], "anti")
        )
        unskewed = unskewed.unionByName(newly_unskewed)
    return (
        unskewed
        if skewed.isEmpty()
        else unskewed.unionByName(_split_by_lsh_bands(skewed, texts, rule))
    )


def assign_comparison_tasks(members: DataFrame) -> DataFrame:
    """Assign each member to a ``block`` and emit one row per comparison ``task`` involving that block.

    Members outside a cluster's largest component fill the first (outer) blocks, and that component fills
    the rest. A task pairs an outer block with itself or a later block, so outer members are compared
    with every other member of the cluster.
    """
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    is_outside = _is_outside_main_component()
    block = F.when(is_outside, hash_to_block(outer_blocks)).otherwise(
        outer_blocks + hash_to_block(inner_blocks)
    )
    paired_block = F.explode(F.sequence(F.lit(0), _member_task_count() - 1))
    return (
        _plan_block_layout(members)
        .select(
            "circle",
            "node",
            "root",
            block.alias("block"),
            paired_block.alias("partner"),
        )
        .select(
            "circle",
            "node",
            "root",
            "block",
            F.array_sort(F.array("block", "partner")).alias("task"),
        )
    )


def _plan_block_layout(members: DataFrame) -> DataFrame:
    """Keep multi-component clusters and add their ``main`` component and ``outer`` and ``inner`` block counts."""
    load = F.col("load")
    components = members.groupBy("circle", "root").agg(F.sum(load).alias("load"))
    main_load = F.when(F.sum(load) > MAX_BLOCK_LOAD, F.max(load)).otherwise(0)
    # A component smaller than half a block does not justify dedicated blocks.
    main_load = F.when(2 * main_load >= MAX_BLOCK_LOAD, main_load).otherwise(0)
    layouts = components.groupBy("circle").agg(
        F.count("*").alias("groups"),
        F.when(main_load > 0, F.max(F.struct(load, "root"))["root"]).alias("main"),
        required_blocks(F.sum(load) - main_load).alias("outer"),
        required_blocks(main_load).alias("inner"),
    )
    return lookup_join(members, layouts.filter("groups > 1").drop("groups"), ["circle"])


def _is_outside_main_component() -> Column:
    return ~F.col("root").eqNullSafe(F.col("main"))


def _member_task_count() -> Column:
    return F.col("outer") + F.when(
        _is_outside_main_component(), F.col("inner")
    ).otherwise(0)


def _separate_skewed_clusters(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_layout = materialize(_plan_block_layout(members), "crowds")
    is_skewed = F.col("outer") > SKEW_THRESHOLD_BLOCKS
    return with_layout.filter(~is_skewed).select(*members.columns), with_layout.filter(
        is_skewed
    ).select(*members.columns)


def _split_by_lsh_bands(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return the clustering with the lowest shuffle cost: unchanged, merged into one, or split by LSH bands."""

    def estimate_cost(clusters: DataFrame) -> int:
        return (
            _plan_block_layout(clusters)
            .agg(F.sum(F.col("load").cast("decimal(38)") * _member_task_count()))
            .first()[0]
            or 0
        )

    merged = materialize(
        members.withColumn("circle", F.lit(-1).cast("bigint")).distinct(), "crowds"
    )
    plans_by_cost = {estimate_cost(members): members, estimate_cost(merged): merged}
    total_load = merged.agg(F.sum("load")).first()[0]
    for band_width in BAND_WIDTHS:
        if rule.bands(band_width) * total_load >= min(plans_by_cost):
            break
        band_keys = _map_shingle_set(
            _make_band_hasher(rule.bands(band_width), band_width), rule
        )
        banded = materialize(
            merged.join(texts, "node")
            .withColumn("circle", F.explode(band_keys))
            .drop("text"),
            "bands",
        )
        plans_by_cost[estimate_cost(banded)] = banded
    return plans_by_cost[min(plans_by_cost)]


def _make_band_hasher(
    num_bands: int, band_width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps shingle hashes to one key per band. Each odd multiplier permutes the hashes."""
    multipliers = mix64(
        np.arange(1, num_bands * band_width + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def compute_band_keys(hashes: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            hashes.view(np.uint64),
            1 + len(hashes) * len(multipliers) // VALUES_PER_BATCH,
        )
        signature = np.min(
            [(chunk[:, None] * multipliers).min(axis=0) for chunk in chunks], axis=0
        )
        return mix64(signature).reshape(num_bands, band_width).sum(axis=1)

    return compute_band_keys


def _map_shingle_set(
    transform: Callable[[np.ndarray], np.ndarray], rule: Resemblance
) -> Column:
    """Apply ``transform`` to the distinct shingle hashes of ``text`` and return an array column."""

    @F.arrow_udf("array<bigint>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RollingHash()
        for texts in batches:
            yield to_list_array(
                list(
                    map(transform, iter_shingle_sets(texts, rule.shingle_words, hasher))
                ),
                np.int64,
            )

    return apply.asNondeterministic()("text")


def find_prunable_members(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return the (``circle``, ``node``) pairs that cannot match any member of their cluster with a different ``root``.

    Two sets can match only if neither is larger than the other's ``reach``. Each node's text is read once,
    regardless of how many clusters it belongs to, and the cost is linear in the number of shingles.
    """
    size, reach = F.col("n_shingles"), F.col("reach")
    with_counts = members.join(
        _count_shared_shingles(members.select("node", "root").distinct(), texts, rule),
        "node",
        "left",
    )
    max_match_size = (
        F.floor(F.coalesce("shared", F.lit(0)) * (100 + rule.percent) / rule.percent)
        - size
    )
    size_bounds = materialize(
        with_counts.select("circle", "node", size, max_match_size.alias("reach")),
        "reaches",
    )

    # Aggregate to one row per distinct size or reach in each cluster, regardless of its member count.
    reach_by_size = size_bounds.select(
        "circle", size.alias("reach"), reach.alias("offer")
    )
    reach_by_size = reach_by_size.unionByName(
        size_bounds.select("circle", reach), allowMissingColumns=True
    )
    reach_by_size = reach_by_size.groupBy("circle", "reach").agg(
        F.max("offer").alias("offer")
    )
    running_max = reach_by_size.withColumn(
        "offer", F.max("offer").over(Window.partitionBy("circle").orderBy("reach"))
    )
    with_max_reach = lookup_join(size_bounds, running_max, ["circle", "reach"])
    return with_max_reach.filter(
        F.col("offer").isNull() | (F.col("offer") < size)
    ).select("circle", "node")


def _count_shared_shingles(
    nodes: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Count each node's shingles that also occur in another component. Nodes with none are omitted."""
    shingle_sets = nodes.join(texts, "node").select(
        "node", "root", _map_shingle_set(np.asarray, rule).alias("shingles")
    )
    exploded = materialize(shingle_sets, "shingles").select(
        "node", "root", F.explode("shingles").alias("shingle")
    )
    cross_component = (
        exploded.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("crosses"))
        .filter("crosses")
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them.
    shared = lookup_join(exploded, cross_component.hint("merge"), ["shingle"], "semi")
    return shared.groupBy("node").agg(F.count("*").alias("shared"))

"""Test the generic DataFrame operators against brute-force results on data with hot keys, ties and nulls."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmerge.operators import neighbours, spelling
from reelmerge.operators.contract import ContractError, enforce_contract
from reelmerge.operators.frames import create_local_df
from reelmerge.operators.graph import connected_components, find_terminal_nodes
from reelmerge.operators.lookup import lookup_join, salted_lookup_join
from reelmerge.operators.merge import find_hot_keys, outer_merge, resolve_by_priority
from reelmerge.operators.neighbours import nearest_neighbours
from reelmerge.operators.ranking import (
    exact_percentiles,
    with_row_number,
    with_group_row_index,
    top_per_group,
    with_descending_rank,
)
from reelmerge.operators.sequences import with_last_before
from reelmerge.operators.similarity import similar_pairs
from reelmerge.operators.spelling import close_spellings, nearest_spellings
from reelmerge.schemas import DOUBLE, INT, LONG, STRING, schema_of
from tests import brute_force
from tests.support import assert_same_rows, run_and_get_plan, collect_rows


def test_enforce_contract_orders_columns_and_reports_all_violations(spark):
    df = create_local_df(spark, [(1, "x", 2)], schema_of(b=LONG, a=STRING, spare=INT))
    assert collect_rows(enforce_contract(df, schema_of(a=STRING, b=LONG))) == [("x", 1)]
    with pytest.raises(
        ContractError,
        match="b should be int but is bigint; c should be string but is missing",
    ):
        enforce_contract(df, schema_of(b=INT, c=STRING))


def test_resolve_by_priority_falls_back_only_on_null(spark):
    df = create_local_df(
        spark,
        [(0, 5), (-1, 5), (None, 5), (None, None)],
        schema_of(first=LONG, second=LONG),
    )
    assert collect_rows(resolve_by_priority(df, "best", ["first", "second"])) == [
        (0,),
        (-1,),
        (5,),
        (None,),
    ]


@pytest.mark.parametrize("rows_per_cell", [10_000, 3, 40])
def test_outer_merge_returns_all_combinations_regardless_of_salting(
    spark, rows_per_cell
):
    rng = random.Random(2)
    keys = ["hot in all"] * 4 + ["b", "c", "d", "e", "f", "g", None]
    tables = [
        [(rng.choice(keys), rng.randrange(4)) for _ in range(size)]
        for size in (30, 12, 45)
    ]
    tables[1] += [("hot in one", 1)] * 40
    tables[2] += [("hot in one", 2)]
    expected = []
    for key in {key for rows in tables for key, _ in rows} - {None}:
        values = [
            [value for row_key, value in rows if row_key == key] or [None]
            for rows in tables
        ]
        expected += [(key, *combination) for combination in itertools.product(*values)]
    for index, rows in enumerate(tables):
        expected += [
            (None, *[value if index == i else None for i in range(3)])
            for key, value in rows
            if key is None
        ]

    dfs = [
        create_local_df(spark, rows, schema_of(key=STRING, **{f"v{index}": INT}))
        for index, rows in enumerate(tables)
    ]
    assert_same_rows(outer_merge(dfs, ["key"], rows_per_cell), expected)


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_outer_merge_distributes_duplicate_rows_across_partitions(
    spark, many_partitions, hot_key
):
    left_df = spark.range(0, 64_000, 1, 32).select(
        F.lit(hot_key).cast("string").alias("key"), F.lit(1).alias("left")
    )
    right_df = create_local_df(spark, [("hot", 2)], schema_of(key=STRING, right=INT))
    merged_df = outer_merge([left_df, right_df], ["key"], 1_000).filter(
        F.col("left") == 1
    )
    partition_counts = [
        row["count"]
        for row in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 64_000
    assert max(partition_counts) < 64_000 / 3


def test_find_hot_keys_limits_replication_when_two_tables_are_skewed(spark):
    union_df = spark.range(22_003).selectExpr(
        "'hot' AS key", "int(id >= 2000) + int(id >= 22000) AS _table"
    )
    assert collect_rows(find_hot_keys(union_df, ["key"], 4, rows_per_cell=30_000)) == [
        ("hot", [20, 200, 1, 1])
    ]


@pytest.fixture
def skew_splitting_at_small_scale(settings) -> None:
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


def test_lookup_join_on_aggregate_uses_skew_join(spark, skew_splitting_at_small_scale):
    df = spark.range(0, 60_000, 1, 20).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1)
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.sum(F.col("id") - F.col("first")).alias("total"))
        .filter("total > 0")
    )
    assert "skew=true" in run_and_get_plan(totals_df)
    assert_same_rows(totals_df, [(-1, sum(i - 1 for i in range(60_000) if i % 3))])


def test_lookup_join_leaves_null_keys_unmatched_and_rejects_key_type_mismatch(spark):
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], schema_of(key=INT))
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], schema_of(key=INT, name=STRING)
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            df, lookup_df.withColumn("key", F.col("key").cast("bigint")), ["key"]
        )


def test_salted_lookup_join_distributes_hot_key_and_drops_unmatched_rows(
    spark, settings, many_partitions
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(0, 200_004, 1, 4).selectExpr(
        "CASE WHEN id > 3 THEN 0 WHEN id > 0 THEN id END AS key"
    )
    lookup_df = create_local_df(
        spark,
        [(0, "hot"), (1, None), (None, "none"), (9, "spare")],
        schema_of(key=LONG, name=STRING),
    )
    joined_df = salted_lookup_join(
        df, lookup_df, ["key"], df.groupBy("key").agg(F.count("*").alias("rows"))
    )
    assert_same_rows(
        joined_df.groupBy(*joined_df.columns).count(),
        [(0, "hot", 200_000), (1, None, 1)],
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200_000 / 3
    )


@pytest.fixture
def amounts() -> list[tuple[int, int]]:
    rng = random.Random(3)
    pool = [
        0,
        0,
        0,
        -1,
        1,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
        *range(10**9, 10**9 + 40),
        *range(-300, 300, 7),
    ]
    return [(rng.choice([1, 1, 1, 2]), rng.choice(pool)) for _ in range(600)] + [(3, 5)]


def test_descending_rank_assigns_same_rank_to_ties(spark, amounts):
    ranked_df = with_descending_rank(
        create_local_df(spark, amounts, schema_of(group=INT, amount=LONG)),
        ["group"],
        "amount",
        "rank",
    )
    assert_same_rows(
        ranked_df,
        [
            (*row, 1 + sum(g == row[0] and amount > row[1] for g, amount in amounts))
            for row in amounts
        ],
    )


def test_percentiles_are_exact(spark, amounts):
    percentiles = {"p1": 1, "p50": 50, "p51": 51, "p95": 95, "p100": 100}
    df = create_local_df(
        spark, [*amounts, (1, None), (4, None)], schema_of(group=INT, amount=LONG)
    )
    groups = {
        group: sorted(amount for row_group, amount in amounts if row_group == group)
        for group in (1, 2, 3)
    }
    expected = [
        (group, *[values[-(-len(values) * p // 100) - 1] for p in percentiles.values()])
        for group, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["group"], "amount", percentiles), expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(0, 1000, 1, 4).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "WindowGroupLimit" in run_and_get_plan(top_df).split("Exchange")[-1]


def test_with_last_before_carries_values_across_partitions(spark, many_partitions):
    rng = random.Random(4)
    rows = [
        (
            rng.choice("ahhhhhhz"),
            time,
            time if rng.random() < 0.7 else None,
            time if time in (3, 200) else None,
        )
        for time in range(400)
    ]
    expected, last_by_key = [], {}
    for key, time, *values in rows:
        expected.append((key, time, *values, *last_by_key.get(key, (None, None))))
        last_by_key[key] = [
            old if new is None else new for old, new in zip(expected[-1][-2:], values)
        ]

    events_df = create_local_df(
        spark,
        rng.sample(rows, len(rows)),
        schema_of(key=STRING, time=INT, common=INT, rare=INT),
    )
    actual = with_last_before(
        events_df, ["key"], ["time"], {"last_common": "common", "last_rare": "rare"}
    )
    assert_same_rows(actual, expected)


def _make_graph_edges() -> list[tuple[int, int]]:
    """Return edges forming a long shuffled chain, a hub, a cycle with a tail, isolated pairs and a self-loop."""
    nodes = random.Random(5).sample(range(1000), 1000)
    chain = nodes[:300]
    spokes = nodes[300:500]
    cycle = nodes[500:516]
    tail = nodes[516:560]
    pairs = nodes[560:600]
    return [
        *itertools.pairwise(chain),
        *[(spoke, chain[150]) for spoke in spokes],
        *itertools.pairwise([*tail, *cycle, cycle[0]]),
        *zip(pairs[::2], pairs[1::2]),
        (nodes[600], nodes[600]),
    ]


def test_find_terminal_nodes_resolves_paths_and_detects_cycles(spark):
    successors = dict(_make_graph_edges())

    def follow_path(node: int) -> tuple:
        for hops in range(1, len(successors) + 1):
            node = successors[node]
            if node not in successors:
                return node, hops
        return None, None

    actual = find_terminal_nodes(
        create_local_df(spark, successors.items(), schema_of(node=INT, next=INT))
    )
    assert_same_rows(actual, [(node, *follow_path(node)) for node in successors])


def test_find_terminal_nodes_distributes_hot_node_across_tasks(
    spark, skew_splitting_at_small_scale
):
    successors_df = spark.range(1, 80_000, 1, 8).select(
        F.col("id").alias("node"),
        F.when(F.col("id") % 2 == 0, 1).otherwise(-F.col("id")).alias("next"),
    )
    paths_df = find_terminal_nodes(successors_df)
    hot_node_paths_df = paths_df.filter(F.col("hops") == 2)
    assert hot_node_paths_df.filter(F.col("end") == -1).count() == 39_999
    # Each join task wrote its own file, so rows per file equals rows per task.
    task_counts_df = hot_node_paths_df.groupBy(F.input_file_name()).count()
    assert task_counts_df.agg(F.max("count")).first()[0] < 39_999 / 3


def test_connected_components_are_labelled_by_smallest_node(spark):
    edges = _make_graph_edges()
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    actual = connected_components(
        create_local_df(
            spark, edges + [(b, a) for a, b in edges[:50]], schema_of(a=INT, b=INT)
        )
    )
    assert_same_rows(actual, roots.items())


@pytest.mark.parametrize("small_block", [1, 32])
def test_nearest_spellings_matches_brute_force(spark, small_block):
    rng = random.Random(6)

    def generate_texts(count: int) -> set[tuple[int, str]]:
        def generate_text() -> str:
            letters = "".join(rng.choices("ab𠮷 z", k=rng.randrange(7)))
            return rng.choice(["{}", "{}", "the {}", "{} ii"]).format(letters)

        return {(rng.randrange(2), generate_text()) for _ in range(count)}

    long_text = "".join(rng.choices("abc", k=400))
    probes = generate_texts(300) | {
        (0, "x" + long_text[:-1]),
        (2, "alone"),
        (3, "pq"),
        (3, "rxst"),
    }
    targets = (
        generate_texts(300)
        | {(0, long_text)}
        | {(3, first + second) for first in "uvwx" for second in "stu"}
    )
    nearest = {
        (group, text): brute_force.nearest_spelling(
            text, [target for g, target in targets if g == group]
        )
        for group, text in probes
    }
    schema = schema_of(group=INT, text=STRING)
    actual = nearest_spellings(
        create_local_df(spark, probes, schema),
        create_local_df(spark, targets, schema),
        ["group"],
        small_block,
    )
    assert_same_rows(
        actual, [(*probe, *match) for probe, match in nearest.items() if match]
    )


@pytest.mark.parametrize("small_bucket", [1, 32])
def test_similar_pairs_has_high_recall_and_no_false_positives(spark, small_bucket):
    rng = random.Random(7)
    names = [
        "".join(rng.choices("abcdefgh𠮷", k=rng.choice([3, 9, 30, 300])))
        for _ in range(150)
    ]
    texts = {
        f"the long and winding tale of {name}{suffix}"
        for name in names
        for suffix in ("", " 2", " part iii")
    }
    texts |= {"aaa", "aaaa", "ab", ""}
    expected = brute_force.similar_pairs(texts, 0.8)
    pairs_df = similar_pairs(
        create_local_df(spark, zip([*texts, None]), schema_of(text=STRING)),
        0.8,
        small_bucket=small_bucket,
    )
    actual = collect_rows(pairs_df)
    assert all(
        expected[first, second] == pytest.approx(similarity)
        for first, second, similarity in actual
    )
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 300


def test_splitting_large_buckets_preserves_all_pairs(spark):
    rng = random.Random(11)
    numbers = {
        str(rng.randrange(10**digits)) for digits in (2, 4, 5, 6) for _ in range(300)
    }
    texts = {
        f"untitled feature {number}{suffix}"
        for number in numbers
        for suffix in ("", "0", " cut")[: 1 + int(number) % 3]
    }
    df = create_local_df(spark, zip(texts), schema_of(text=STRING))
    # With many single-hash LSH bands, every similar pair shares a bucket and the buckets are very large.
    actual = similar_pairs(df, 0.8, bands=10, hashes_per_band=1, small_bucket=2)
    assert_same_rows(
        actual,
        [
            (*pair, similarity)
            for pair, similarity in brute_force.similar_pairs(texts, 0.8).items()
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 4, 9_000])
def test_nearest_neighbours_are_distinct_with_high_recall(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 1_000)
    points = np.random.default_rng(8).normal(size=(count, 4))
    points[: count // 3] = 0.5
    points[-1:] = 1e3
    feature_cols = ["w", "x", "y", "z"]
    df = create_local_df(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        schema_of(id=INT, **dict.fromkeys(feature_cols, DOUBLE)),
    )
    actual = sorted(collect_rows(nearest_neighbours(df, feature_cols, k=5)))

    k = min(5, max(count - 1, 0))
    assert [row[:2] for row in actual] == [
        (i, position + 1) for i in range(count) for position in range(k)
    ]
    assert set(
        Counter(
            (point_id, neighbour_id) for point_id, _, neighbour_id, _ in actual
        ).values()
    ) <= {1}
    assert all(
        point_id != neighbour_id
        and math.isclose(math.dist(points[point_id], points[neighbour_id]), distance)
        for point_id, _, neighbour_id, distance in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), k)[k] for point in points
    ]
    assert sum(
        distance <= kth_distances[point_id] + 1e-9
        for point_id, _, _, distance in actual
    ) >= 0.95 * len(actual)


def test_nearest_neighbours_span_slices_regardless_of_partitioning(
    spark, settings, monkeypatch, many_partitions
):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 50)
    collinear_df = spark.range(9_000).selectExpr(
        "id", "id / 1000 + pow(id / 9000, 2) AS x", "0.0d AS y"
    )
    for num_partitions in (1, 7):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        actual = nearest_neighbours(
            collinear_df, ["x", "y"], k=1, curves=1, reach=4
        ).select("id", "neighbour")
        assert_same_rows(actual, [(i, abs(i - 1)) for i in range(9_000)])


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(spark.range(0, 5_000, 1, 4), [F.desc("id")], "place")
    assert_same_rows(numbered_df, [(i, 5_000 - i) for i in range(5_000)])


@pytest.mark.parametrize("n_probes", [32, 49])
def test_close_spellings_returns_all_matches_regardless_of_probe_count(
    spark, monkeypatch, n_probes
):
    monkeypatch.setattr(spelling, "PROBES_PER_LOT", 10)
    probes = [
        f"night {first}{second}"
        for first, second in itertools.product("abcdefg", repeat=2)
    ][:n_probes]
    targets = [
        f"night {first}{second}"
        for first, second in itertools.product("tuvwxyz", repeat=2)
    ]
    dfs = [
        create_local_df(spark, zip(texts), schema_of(text=STRING))
        for texts in (probes, [*targets, "light xyz"])
    ]
    actual = close_spellings(*dfs, groups=[]).distinct()
    assert_same_rows(actual, itertools.product(probes, targets, [2]))


def test_group_row_index_handles_groups_spanning_partitions(spark, many_partitions):
    rows = [("hot", 5)] * 300 + [("hot", 1), ("one", 9), ("two", 4), ("two", 3)]
    df = create_local_df(spark, rows, schema_of(group=STRING, value=INT)).repartition(6)
    expected = [(*row, index) for index, row in enumerate(sorted(rows)[:301])]
    expected += [("one", 9, 0), ("two", 3, 0), ("two", 4, 1)]
    assert_same_rows(with_group_row_index(df, ["group"], ["value"], "place"), expected)

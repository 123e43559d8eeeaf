import itertools
import posixpath

import pytest
from pyspark.sql import functions as F

from reelmerge.operators import merge
from reelmerge.operators.frames import create_local_df
from reelmerge.operators.merge import MaterializedTables, outer_merge
from reelmerge.plans.unify import (
    MaterializedFeeds,
    merge_feeds,
    unify,
    unify_with_lineage,
)
from reelmerge.schemas import BOX_OFFICE_FEEDS, INT, STRING, schema_of
from reelmerge.sources.tables import read_feeds
from tests.support import assert_same_rows, run_and_get_plan

TABLES = [
    [*[("hot", n % 5) for n in range(12)], ("plain", 1), ("first only", 2), (None, 3)],
    [
        *[("hot", n) for n in range(9)],
        *[("hot in one", n) for n in range(30)],
        ("plain", 4),
        (None, 5),
    ],
    [*[("hot", n) for n in range(7)], ("hot in one", 6), ("plain", 7), ("plain", 7)],
]


def brute_force_join(tables: list[list[tuple]]) -> list[tuple]:
    rows = []
    for key in {key for table in tables for key, _ in table} - {None}:
        values = [
            [value for row_key, value in table if row_key == key] or [None]
            for table in tables
        ]
        rows += [(key, *combination) for combination in itertools.product(*values)]
    for table in tables:
        rows += [
            (None, *[value if src is table else None for src in tables])
            for key, value in table
            if key is None
        ]
    return rows


def count_input_dirs(dfs) -> int:
    return len({posixpath.dirname(file) for df in dfs for file in df.inputFiles()})


@pytest.fixture(scope="module")
def stored(spark) -> MaterializedTables:
    schemas = [
        schema_of(key=STRING, **{f"v{index}": INT}) for index in range(len(TABLES))
    ]
    return MaterializedTables(
        [create_local_df(spark, rows, schema) for rows, schema in zip(TABLES, schemas)]
    )


@pytest.mark.parametrize("only", [[0, 1, 2], [2, 0], [1]])
def test_merges_subset_of_materialized_tables_with_hot_keys(stored, only):
    merged = stored.merge(["key"], only, rows_per_cell=6)
    assert merged.columns == ["key", *[f"v{index}" for index in only]]
    assert_same_rows(merged, brute_force_join([TABLES[index] for index in only]))


def test_key_filter_drops_all_rows_for_excluded_keys(stored):
    merged = stored.merge(["key"], where=F.col("key") != "hot", rows_per_cell=6)
    assert_same_rows(
        merged, [row for row in brute_force_join(TABLES) if row[0] not in ("hot", None)]
    )


def test_hot_key_does_not_determine_partition_count_for_other_keys(spark, settings):
    settings({"spark.sql.shuffle.partitions": 40})
    left = spark.range(6_000).select(
        F.greatest(F.col("id") - 4_000, F.lit(0)).alias("key"),
        F.col("id").alias("left"),
    )
    right = spark.range(2_000).select(
        F.col("id").alias("key"), F.col("id").alias("right")
    )
    rows = (
        outer_merge([left, right], ["key"], 100)
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == 6_000
    assert len({partition_id for key, partition_id in rows if key == 0}) > 15
    assert len({partition_id for key, partition_id in rows if key != 0}) == 1


def test_hot_keys_add_no_extra_scan_or_shuffle(stored):
    plan = run_and_get_plan(stored.merge(["key"], rows_per_cell=6))
    assert (
        plan.count("FileScan"),
        plan.count("FullOuter"),
        plan.count("ShuffleQueryStage"),
    ) == (3, 2, 4)


def test_hot_key_merge_handles_null_key_columns_and_empty_table(spark):
    null_keys = [("hot", None), (None, 1), (None, None)] * 2
    left = [
        *[("hot", 1, n % 2) for n in range(8)],
        ("", 1, None),
        ("hot", 2, 5),
        *[(*key, 6) for key in null_keys],
    ]
    right = [
        *[("hot", 1, None)] * 3,
        ("", 1, 7),
        ("", 1, 7),
        *[(*key, 8) for key in null_keys],
    ]
    tables = [
        create_local_df(spark, rows, schema_of(title=STRING, year=INT, **{name: INT}))
        for name, rows in {"left": left, "empty": [], "right": right}.items()
    ]
    expected = [("hot", 1, n % 2, None, None) for n in range(24)] + [
        ("", 1, None, None, 7)
    ] * 2
    expected += [
        (*key, *values)
        for key in null_keys
        for values in [(6, None, None), (None, None, 8)]
    ]
    assert_same_rows(
        outer_merge(tables, ["title", "year"], 3),
        [*expected, ("hot", 2, 5, None, None)],
    )


@pytest.mark.parametrize("rows_per_task, tasks", [(1_000, 6), (10, 16)])
def test_non_hot_and_null_key_partitions_scale_with_row_count(
    spark, settings, monkeypatch, rows_per_task, tasks
):
    settings({"spark.sql.shuffle.partitions": 8})
    monkeypatch.setattr(merge, "ROWS_PER_TASK", rows_per_task)
    left = spark.range(4_000).selectExpr(
        "CASE WHEN id < 500 THEN 0 WHEN id < 2000 THEN id END AS key", "id AS left"
    )
    right = spark.range(2_000).selectExpr("id AS key", "id AS right")
    rows = (
        outer_merge([left, right], ["key"], 100)
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert (
        len({part for key, part in rows if key})
        == len({part for key, part in rows if key is None})
        == tasks
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_materialized_feeds_are_reused_across_outputs(spark, request, folder):
    feeds = read_feeds(spark, request.getfixturevalue(folder))
    box_office = {name: feeds[name] for name in BOX_OFFICE_FEEDS}
    separate = (
        unify(feeds),
        unify_with_lineage(feeds),
        merge_feeds(feeds),
        merge_feeds(box_office),
    )
    staged = MaterializedFeeds(feeds)
    shared = (
        staged.unified(),
        staged.unified_with_lineage(),
        staged.merged(),
        staged.merged(BOX_OFFICE_FEEDS),
    )
    assert (count_input_dirs(separate), count_input_dirs(shared)) == (4, 1)
    for actual, expected in zip(shared, separate):
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)

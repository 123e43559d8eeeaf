"""Test hash-based sampling against a full sort of each group."""

import pytest
from pyspark.sql import functions as F

from reelmerge.llm import sampling
from reelmerge.llm.sampling import bottom_k_per_group
from tests.llm.support import make_df
from tests.support import assert_same_rows, collect_rows

DRAW_SCHEMA = "lang string, draw bigint"


def test_large_group_is_sampled_exactly_without_ranking_all_rows(spark, monkeypatch):
    lang = (
        F.when(F.col("id") < 30, "rare")
        .when(F.col("id") % 10 == 0, "common")
        .otherwise("dominant")
    )
    df = spark.range(100_000).select(lang.alias("lang"), F.xxhash64("id").alias("draw"))
    original_rank = sampling.top_per_group
    rank_inputs = []
    monkeypatch.setattr(
        sampling,
        "top_per_group",
        lambda candidates_df, *args: rank_inputs.append(candidates_df)
        or original_rank(candidates_df, *args),
    )
    assert_same_rows(
        bottom_k_per_group(df, ["lang"], 2_000, 3),
        original_rank(df, ["lang"], ["draw"], 2_000),
    )
    assert rank_inputs[0].filter("lang = 'dominant'").count() < 4_400


def test_handles_extreme_values_ties_and_null_keys(spark):
    min_long, max_long = -(1 << 63), (1 << 63) - 1
    rows = [
        ("a", max_long),
        ("a", min_long),
        ("a", 0),
        ("a", 0),
        ("b", max_long),
        (None, 1),
    ]
    sample_df = bottom_k_per_group(make_df(spark, rows, DRAW_SCHEMA), ["lang"], 2, 2)
    assert sorted(collect_rows(sample_df)) == [
        ("a", min_long, 1),
        ("a", 0, 2),
        ("b", max_long, 1),
    ]


def test_empty_input_returns_empty_sample(spark):
    assert bottom_k_per_group(make_df(spark, [], DRAW_SCHEMA), ["lang"], 2, 2).isEmpty()


def test_rejects_too_many_groups(spark):
    with pytest.raises(ValueError, match="more than 2 values of lang"):
        bottom_k_per_group(
            make_df(spark, zip("abc", range(3)), DRAW_SCHEMA), ["lang"], 2, 2
        )

"""Tests for rank correlation with gross: parity with plain Python on edge cases, and shuffle behavior."""

import random
import re
import statistics

import pytest
from pyspark.sql import DataFrame

from reelmerge.operators import lookup
from reelmerge.operators.frames import create_local_df
from reelmerge.reports.reception import GROSS_FACTORS, gross_correlation
from reelmerge.schemas import FILMS_SCHEMA
from tests.support import assert_same_rows

AMOUNTS = [
    None,
    None,
    0,
    0,
    -5,
    7,
    2**53 - 1,
    2**53,
    2**53 + 1,
    -(2**53),
    -(2**53) - 1,
    2**63 - 1,
    2**63 - 2,
    -(2**63),
]
SCORES = [None, None, 0.0, -0.0, 7.5, 7.501, -1.0, 1e300]


def spearman(pairs: list[tuple]) -> float | None:
    columns = list(zip(*pairs))
    if len(pairs) < 3 or any(len(set(column)) == 1 for column in columns):
        return None
    ranks = [
        [
            sum(other < value for other in column) + column.count(value) / 2
            for value in column
        ]
        for column in columns
    ]
    return round(statistics.correlation(*ranks), 9)


@pytest.mark.parametrize("rows_per_part", [10_000, 3])
def test_gross_is_ranked_per_factor_over_non_null_pairs(
    spark, monkeypatch, rows_per_part
):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", rows_per_part)
    rng = random.Random(5)
    pools = {"year": [1999, 2000, 2009], "critic_score_pct": [None, -1, 50, 300]}
    pools |= {name: SCORES for name in ("top_critic_score", "audience_avg_score")}
    pools |= {name: AMOUNTS for name in FILMS_SCHEMA.names[-4:]}
    films = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(300)
    ]
    films += films[:40]
    films += [
        {"year": 1950, "domestic_gross": 1},
        {"year": 1960, "critic_score_pct": 1},
    ]
    films += [
        {"year": 1970, "international_gross": 3, "marketing_spend": spend}
        for spend in range(4)
    ]

    groups = {}
    for film in films:
        grosses = [
            film[name]
            for name in ("domestic_gross", "international_gross")
            if film.get(name) is not None
        ]
        for name in GROSS_FACTORS:
            if grosses and film.get(name) is not None:
                groups.setdefault((film["year"] // 10 * 10, name), []).append(
                    (film[name], sum(grosses))
                )
    films_df = create_local_df(
        spark,
        [[film.get(name) for name in FILMS_SCHEMA.names] for film in films],
        FILMS_SCHEMA,
    )
    assert_same_rows(
        gross_correlation(films_df),
        [(*key, len(pairs), spearman(pairs)) for key, pairs in groups.items()],
    )
    assert gross_correlation(films_df.limit(0)).isEmpty()


@pytest.fixture
def plans_of(spark, settings, monkeypatch, capsys):
    """Return a function that correlates 30,000 films for a given gross expression and returns all executed plans."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    films_df = spark.range(0, 30_000, 1, 10)
    checkpointed_dfs = []
    original_checkpoint = type(films_df).checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def capture_plans(gross_expr: str) -> str:
        factors = [f"hash(id, '{name}') % 20 AS {name}" for name in GROSS_FACTORS]
        grosses = f"{gross_expr} AS domestic_gross", "0 AS international_gross"
        result = gross_correlation(
            films_df.selectExpr("int(2000 + id % 10) AS year", *grosses, *factors)
        )
        assert [row.films for row in result.collect()] == [30_000] * len(GROSS_FACTORS)
        for df in [*checkpointed_dfs, result]:
            df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(type(films_df), "checkpoint", record_checkpoint)
    return capture_plans


def test_rows_are_not_shuffled_once_per_factor(plans_of):
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", plans_of("id")
    )
    assert max(map(float, shuffle_row_counts)) == 30_000


def test_skewed_gross_triggers_aqe_skew_join(plans_of, settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    assert "skew=true" in plans_of("if(id % 3 = 0, 0, id)")


def test_hot_gross_keys_are_salted_below_skew_join_threshold(plans_of):
    assert re.search(
        r"hashpartitioning\(_part#\w+, decade#\w+, worldwide#",
        plans_of("if(id % 2 = 0, 0, id)"),
    )

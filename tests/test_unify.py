"""Tests for the film table's business rules and query plans."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelmerge.plans import jobs
from reelmerge.plans.films import film_rows
from reelmerge.plans.unify import stamp_ingestion, unify
from reelmerge.schemas import FEEDS, FILMS_SCHEMA, MONEY_MEASURES
from tests.support import (
    assert_same_rows,
    at,
    make_feeds,
    run_and_get_plan,
    collect_rows,
    get_sample_data_dir,
)


def test_joins_on_normalized_title_and_year(spark):
    feeds = make_feeds(
        spark,
        critics=[("RED RING!", "(2001)", "87.9", "8.2", "1,200")],
        box_international=[(" red  ring ", "2001-05-01", 3), ("Red Ring", "1961", 4)],
    )
    assert_same_rows(
        unify(feeds),
        [
            ("red ring", 2001, 87, 8.2, None, None, None, None, 3, None, None),
            ("red ring", 1961, None, None, None, None, None, None, 4, None, None),
        ],
    )


def test_duplicate_keys_fan_out_and_null_titles_stay_unmatched(spark):
    feeds = make_feeds(
        spark,
        box_domestic=[
            ("A", "2001", 1),
            ("a", "2001", 1),
            (None, "2001", 2),
            ("!!!", "2001", 3),
        ],
        box_international=[
            ("A", "2001", 7),
            ("A", "2001", 8),
            ("A", "2001", 9),
            (None, "2001", 5),
            ("???", "2001", 6),
        ],
    )
    assert_same_rows(
        unify(feeds).select("unified_title", "domestic_gross", "international_gross"),
        [("a", 1, 7), ("a", 1, 8), ("a", 1, 9)] * 2
        + [(None, 2, None), (None, None, 5), ("", 3, 6)],
    )


def test_box_office_gross_takes_precedence_unless_null(spark):
    feeds = make_feeds(
        spark,
        audience=[(title, "2001", None, None, 50) for title in "abcd"],
        box_domestic=[
            ("a", "2001", 0),
            ("b", "2001", None),
            ("c", "2001", 10),
            ("c", "2001", None),
        ],
    )
    columns = ["unified_title", "domestic_gross"]
    assert_same_rows(
        unify(feeds).select(*columns),
        [("a", 0), ("b", 50), ("c", 10), ("c", 50), ("d", 50)],
    )
    assert_same_rows(
        film_rows(feeds).select(*columns), [("a", 0), ("b", 50), ("c", 50), ("d", 50)]
    )


def test_quality_rules(spark):
    feeds = make_feeds(
        spark,
        box_domestic=[("year", year, 1) for year in (None, "1887", "1888", "9999")]
        + [("negative", "2001", 1)],
        financials=[
            ("negative", "2001", -1, 1),
            ("zero", "2001", 0, -1),
            ("mixed", "2001", None, 2),
            ("mixed", "2001", -1, 9),
        ],
    )
    expected = [
        ("year", 1888, None),
        ("year", 9999, None),
        ("zero", 2001, -1),
        ("mixed", 2001, 2),
    ]
    for build in (unify, film_rows):
        assert_same_rows(
            build(feeds).select("unified_title", "year", "marketing_spend"), expected
        )


def test_ingestion_timestamp_is_constant_across_actions(spark):
    films = unify(make_feeds(spark, box_domestic=[("a", "2001", 1), ("b", "2002", 2)]))
    start_time = datetime.datetime.now(datetime.timezone.utc)
    timestamped = stamp_ingestion(films)
    (timestamp,) = {row[-1] for _ in range(2) for row in collect_rows(timestamped)}
    assert start_time <= timestamp <= datetime.datetime.now(datetime.timezone.utc)
    assert timestamped.columns == [*FILMS_SCHEMA.names, "ingestion_timestamp"]
    assert {row[-1] for row in collect_rows(stamp_ingestion(films, at(7, 6)))} == {
        at(7, 6)
    }
    with pytest.raises(ValueError, match="time zone"):
        stamp_ingestion(films, datetime.datetime(2026, 3, 7))


def test_film_rows_plan_has_one_shuffle_and_no_join(spark):
    plan = run_and_get_plan(
        jobs.one_row_per_film(spark, get_sample_data_dir("sf0.001"))
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan
    assert "IsNotNull(movie_title)" in plan


def test_key_duplicated_in_every_feed_fans_out_across_partitions(spark):
    def make_rows(feed: str) -> list[tuple]:
        value_factories = {
            "critics": lambda n: (str(n), None, None),
            "audience": lambda n: (None, n, None),
        }
        return [
            ("Untitled", "2025", *value_factories.get(feed, lambda n: (n,))(n % 5))
            for n in range(25)
        ]

    films = unify(make_feeds(spark, **{feed: make_rows(feed) for feed in FEEDS}))
    measure_columns = [
        "critic_score_pct",
        "total_audience_ratings",
        *MONEY_MEASURES[:3],
    ]
    counts = (
        films.groupBy(F.spark_partition_id().alias("task"), *measure_columns)
        .count()
        .toPandas()
    )
    assert counts.groupby(measure_columns)["count"].sum().tolist() == [5**5] * 5**5
    assert counts.groupby("task")["count"].sum().max() < 25**5 / 4


def test_each_feed_is_computed_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feeds = make_feeds(
        spark,
        box_domestic=[("a", "2001", 1)] * 500,
        financials=[("a", "2001", 1, 1)] * 30,
    )
    assert (
        unify(
            {
                name: feed.mapInArrow(count_rows, feed.schema)
                for name, feed in feeds.items()
            }
        ).count()
        == 15_000
    )
    assert rows_read.value == 530

"""Join key checks: title and year parsing, duplicate keys and overlap between feeds."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.keys import (
    extract_year,
    has_complete_key,
    has_valid_key,
    has_valid_year,
    normalize_title,
)
from reelmerge.functions.measures import exact, safe_divide
from reelmerge.operators.frames import union_tagged
from reelmerge.operators.lookup import lookup_join
from reelmerge.plans.films import film_keys, is_in_feed, listings, single_feed_name
from reelmerge.plans.unify import conform, conform_feeds, has_valid_budget
from reelmerge.schemas import FEEDS, FINANCIALS, FILM_KEY, Feed
from reelmerge.sources.tables import Feeds
from reelmerge.workspace import materialize


def build_title_lookup(feeds: Feeds) -> DataFrame:
    """Map each raw title to its join key and row count. Each distinct title is normalised only once."""
    return (
        listings(feeds)
        .filter(F.col("raw_title").isNotNull())
        .groupBy("raw_title")
        .agg(F.count("*").alias("row_count"))
        .select(
            "raw_title",
            normalize_title(F.col("raw_title")).alias("unified_title"),
            "row_count",
        )
    )


def profile_year_formats(feeds: Feeds) -> DataFrame:
    """List each feed's distinct raw years with their parsed value, validity and row count."""
    return (
        listings(feeds)
        .filter(F.col("raw_year").isNotNull())
        .groupBy("feed", "raw_year")
        .agg(F.count("*").alias("row_count"))
        .withColumn("year", extract_year(F.col("raw_year")))
        .select(
            "feed", "raw_year", "year", has_valid_year().alias("is_valid"), "row_count"
        )
    )


def find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Find duplicate keys within each feed and count their distinct raw titles and measure combinations."""

    def with_raw_title(feed: Feed) -> DataFrame:
        return conform(
            feeds[feed.name], feed, [F.col(feed.title_column).alias("raw_title")]
        )

    key_cols = ["feed", *FILM_KEY]
    records = union_tagged(
        {name: with_raw_title(FEEDS[name]) for name in feeds}, "feed"
    ).filter(has_complete_key())
    records = materialize(records, "listings")
    measure_values = F.struct(
        *[measure for name in feeds for measure in FEEDS[name].measures]
    )
    # Multiple distinct aggregates expand each row, so filter out the many unique keys first.
    duplicate_keys = (
        records.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    return (
        lookup_join(records, duplicate_keys, key_cols)
        .groupBy(*key_cols, "row_count")
        .agg(
            F.count_distinct("raw_title").alias("spellings"),
            F.count_distinct(measure_values).alias("versions"),
        )
    )


def _rows_per_feed() -> list[Column]:
    return [F.count_if(F.col("feed") == name).alias(f"{name}_rows") for name in FEEDS]


def forecast_fanout(feeds: Feeds) -> DataFrame:
    """Return keys that will fan out in the merge, with their row counts per feed and after merging."""
    merged_rows = math.prod(
        exact(F.greatest(f"{name}_rows", F.lit(1))) for name in FEEDS
    )
    return (
        listings(feeds)
        .filter(has_complete_key())
        .groupBy(*FILM_KEY)
        .agg(*_rows_per_feed())
        .filter(F.greatest(*[f"{name}_rows" for name in FEEDS]) > 1)
        .withColumn("merged_rows", exact(merged_rows))
    )


def reconcile_counts(feeds: Feeds) -> DataFrame:
    """Count rows and keys at each stage from the feeds to the published table.

    Merged row counts are derived from each key's per-feed counts, without running the merge.
    """
    counts_by_key = (
        union_tagged(conform_feeds(feeds), "feed")
        .groupBy(*FILM_KEY)
        .agg(
            *_rows_per_feed(), F.count_if(~has_valid_budget()).alias("negative_budgets")
        )
    )
    feed_counts = {name: F.col(f"{name}_rows") for name in FEEDS}
    fanout = math.prod(
        F.greatest(count, F.lit(1))
        for name, count in feed_counts.items()
        if name != FINANCIALS.name
    )
    # Rows with a complete key fan out in the join; all others pass through unmatched.
    merged_rows = F.when(
        has_complete_key(), fanout * F.greatest(feed_counts[FINANCIALS.name], F.lit(1))
    ).otherwise(sum(feed_counts.values()))
    negative_budget_rows = F.col("negative_budgets") * F.when(
        has_complete_key(), fanout
    ).otherwise(1)
    stages = feed_counts | {
        "merged": merged_rows,
        "rejected_year": F.when(has_valid_year(), 0).otherwise(merged_rows),
        "rejected_budget": F.when(has_valid_year(), negative_budget_rows).otherwise(0),
        "published": F.when(
            has_valid_year(), merged_rows - negative_budget_rows
        ).otherwise(0),
    }

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    stage_summaries = [
        F.struct(
            F.lit(stage).alias("stage"),
            sum_or_zero(F.col(stage)).alias("row_count"),
            F.count_if(F.col("is_keyed") & (F.col(stage) > 0)).alias("key_count"),
            sum_or_zero(F.when(~F.col("is_keyed"), F.col(stage))).alias("unkeyed_rows"),
        )
        for stage in stages
    ]
    return (
        counts_by_key.select(
            has_complete_key().alias("is_keyed"),
            *[count.alias(stage) for stage, count in stages.items()],
        )
        .agg(F.array(*stage_summaries).alias("stages"))
        .select(F.inline("stages"))
    )


def feed_coverage(feeds: Feeds) -> DataFrame:
    """Count films per year by the exact combination of feeds they appear in."""
    combinations = (
        film_keys(feeds).groupBy("year", "feed_mask").agg(F.count("*").alias("films"))
    )
    return combinations.select(
        "year",
        *[is_in_feed(name).alias(f"in_{name}") for name in FEEDS],
        "films",
        safe_divide(
            F.col("films"), F.sum("films").over(Window.partitionBy("year"))
        ).alias("year_share"),
    )


def find_unmatched_keys(feeds: Feeds) -> DataFrame:
    """Find keys that appear in only one feed, flagging titles that another feed has under a different year."""
    keys = (
        listings(feeds)
        .filter(has_valid_key())
        .groupBy(*FILM_KEY)
        .agg(
            F.bit_or("feed_bit").alias("feed_mask"),
            F.count("*").alias("row_count"),
            F.min("raw_title").alias("raw_title"),
        )
    )
    # Each window partition has one row per year, regardless of how many feed rows share the title.
    title_feed_mask = F.bit_or("feed_mask").over(Window.partitionBy("unified_title"))
    return (
        keys.withColumn("title_elsewhere", title_feed_mask != F.col("feed_mask"))
        .filter(F.bit_count("feed_mask") == 1)
        .select(
            *FILM_KEY,
            single_feed_name().alias("feed"),
            "row_count",
            "raw_title",
            "title_elsewhere",
        )
    )

"""Find keys that probably refer to the same film. ``keys`` is the output of ``film_keys``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.text import relaxed_title
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.similarity import similar_pairs
from reelmerge.operators.spelling import nearest_spellings
from reelmerge.plans.films import listings, single_feed_name
from reelmerge.schemas import FILM_KEY
from reelmerge.sources.tables import Feeds
from reelmerge.workspace import checkpoint, materialize


def find_off_by_one_years(keys: DataFrame) -> DataFrame:
    """Find titles listed in consecutive years by disjoint sets of feeds, and suggest the year with more feeds."""
    # Each window partition has one row per year.
    title_window = Window.partitionBy("unified_title").orderBy("year")
    next_row = F.lead(F.struct("year", "feed_mask", "feed_count")).over(title_window)
    later = F.col("later")
    return (
        keys.filter(F.col("unified_title") != "")
        .withColumn("later", next_row)
        .filter(
            (later.year - 1 == F.col("year"))
            & (later.feed_mask.bitwiseAND(F.col("feed_mask")) == 0)
        )
        .select(
            "unified_title",
            F.col("year").alias("earlier_year"),
            F.col("feed_count").alias("earlier_feeds"),
            later.feed_count.alias("later_feeds"),
            F.when(later.feed_count > F.col("feed_count"), later.year)
            .otherwise(F.col("year"))
            .alias("suggested_year"),
        )
    )


def group_by_relaxed_key(keys: DataFrame) -> DataFrame:
    """Group keys from the same year whose titles differ only in accents, stop words, spacing or a year suffix."""
    relaxed = relaxed_title(F.col("unified_title"), F.col("year"))
    keys = checkpoint(
        keys.select(*FILM_KEY, "feed_count", relaxed.alias("relaxed_title"))
    )
    keys = keys.filter(F.col("relaxed_title") != "")
    preferred_title = F.min(
        F.struct(-F.col("feed_count"), "unified_title")
    ).unified_title
    duplicate_groups = (
        keys.groupBy("year", "relaxed_title")
        .agg(F.count("*").alias("group_size"), preferred_title.alias("preferred_title"))
        .filter(F.col("group_size") > 1)
    )
    grouped_keys = lookup_join(keys, duplicate_groups, ["year", "relaxed_title"])
    return grouped_keys.select(
        *FILM_KEY, "relaxed_title", "group_size", "preferred_title"
    )


def find_misspellings(keys: DataFrame) -> DataFrame:
    """Match each single-feed key to the nearest multi-feed title from the same year, by edit distance."""
    titles = materialize(
        keys.filter(F.col("unified_title") != "").withColumnRenamed(
            "unified_title", "text"
        ),
        "titles",
    )
    orphans = titles.filter(F.col("feed_count") == 1)
    matches = nearest_spellings(
        orphans, titles.filter(F.col("feed_count") > 1), ["year"]
    )
    return orphans.join(matches, ["text", "year"]).select(
        F.col("text").alias("unified_title"),
        "year",
        single_feed_name().alias("feed"),
        F.col("match").alias("matched_title"),
        "distance",
    )


def find_similar_titles(feeds: Feeds, threshold: float = 0.8) -> DataFrame:
    """Find pairs of normalised titles, across all feeds and years, whose trigram similarity meets ``threshold``."""
    titles = listings(feeds).select(F.col("unified_title").alias("text")).distinct()
    return similar_pairs(titles, threshold).withColumnsRenamed(
        {"text_a": "title_a", "text_b": "title_b"}
    )

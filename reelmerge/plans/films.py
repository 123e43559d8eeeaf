"""Per-film views of the feeds, computed with a single aggregation and no row-level merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import film_key, has_valid_key
from reelmerge.functions.measures import finite
from reelmerge.operators.frames import union_all, union_tagged
from reelmerge.plans.unify import conform_feeds, has_valid_budget
from reelmerge.schemas import (
    BOX_DOMESTIC,
    FEEDS,
    FILMS_SCHEMA,
    FINANCIALS,
    FILM_KEY,
    MEASURES,
)
from reelmerge.sources.tables import Feeds

# A set of feeds is stored as a bit mask, which aggregates in constant space.
FEED_BITS = {name: 1 << position for position, name in enumerate(FEEDS)}


def film_rows(feeds: Feeds, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per film, with the maximum of each measure across the film's unified rows.

    Equivalent to grouping ``unify(feeds)`` by key, but without building the unified rows: the
    maximum over all combinations of a film's rows equals the maximum over each feed's own rows.
    This needs one shuffle, and partial aggregation reduces a hot key to one row per task.
    """
    return aggregate_films(
        union_tagged(conform_feeds(feeds, by), "feed").filter(has_valid_key()), by
    )


def aggregate_films(tagged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the union of all five conformed feeds, tagged by ``feed``, to one row per film."""
    is_budget_valid = has_valid_budget()
    agg_inputs = {
        name: F.col(name) for name in MEASURES if name != "domestic_gross"
    } | {
        "top_critic_score": finite(F.col("top_critic_score")),
        "audience_avg_score": finite(F.col("audience_avg_score")),
        "production_budget": F.when(is_budget_valid, F.col("production_budget")),
        "marketing_spend": F.when(is_budget_valid, F.col("marketing_spend")),
        "domestic_gross_p2": F.col("domestic_gross_p2"),
        "domestic_gross_p3": F.col("domestic_gross_p3"),
        # These two flags are null if the film is absent from the corresponding feed.
        "_any_budget_accepted": F.when(
            F.col("feed") == FINANCIALS.name, is_budget_valid
        ),
        "_any_box_gross_missing": F.when(
            F.col("feed") == BOX_DOMESTIC.name, F.col("domestic_gross_p3").isNull()
        ),
    }
    fallback_gross = F.when(
        F.coalesce("_any_box_gross_missing", F.lit(True)), F.col("domestic_gross_p2")
    )
    return (
        tagged_df.select(
            *by, *FILM_KEY, *[expr.alias(name) for name, expr in agg_inputs.items()]
        )
        .groupBy(*by, *FILM_KEY)
        .agg(*[F.max(name).alias(name) for name in agg_inputs])
        .filter(F.coalesce("_any_budget_accepted", F.lit(True)))
        .withColumn("domestic_gross", F.greatest("domestic_gross_p3", fallback_gross))
        .select(*by, *FILMS_SCHEMA.names)
    )


def max_measure_aggs() -> list[Column]:
    """Return a max aggregate per measure, for combining several film rows into one."""
    return [F.max(name).alias(name) for name in MEASURES]


def listings(feeds: Feeds) -> DataFrame:
    """Return the ``feed``, ``raw_title``, ``raw_year`` and match key of every feed row."""
    raw_df = union_all(
        feed_df.select(
            F.lit(name).alias("feed"),
            F.lit(FEED_BITS[name]).alias("feed_bit"),
            F.col(FEEDS[name].title_column).alias("raw_title"),
            F.col(FEEDS[name].year_column).alias("raw_year"),
        )
        for name, feed_df in feeds.items()
    )
    return raw_df.select("*", *film_key("raw_title", "raw_year"))


def film_keys(feeds: Feeds) -> DataFrame:
    """Return each distinct valid key, with the ``feed_mask`` and ``feed_count`` of the feeds that contain it."""
    return (
        listings(feeds)
        .filter(has_valid_key())
        .groupBy(*FILM_KEY)
        .agg(F.bit_or("feed_bit").alias("feed_mask"))
        .withColumn("feed_count", F.bit_count("feed_mask"))
    )


def is_in_feed(feed_name: str) -> Column:
    return F.col("feed_mask").bitwiseAND(FEED_BITS[feed_name]) != 0


def single_feed_name() -> Column:
    """Return the feed name for a ``feed_mask`` with exactly one bit set."""
    return F.coalesce(
        *[F.when(F.col("feed_mask") == bit, name) for name, bit in FEED_BITS.items()]
    )

"""Approximate aggregations using mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import film_key, has_complete_key, has_valid_key
from reelmerge.functions.measures import decade
from reelmerge.operators.frames import union_tagged
from reelmerge.plans.films import listings
from reelmerge.schemas import FILM_KEY, MONEY_MEASURES
from reelmerge.sources.tables import Feeds

# 2^14 buckets give the distinct-count sketches a standard error of 0.8%.
DISTINCT_SKETCH_LOG_SIZE = 14
# Keeps the rank error of a quantile near 0.1%.
QUANTILE_SKETCH_SIZE = 2_048
# Keeps the error of a key's count below 0.05% of the total row count.
MAX_TRACKED_KEYS = 10_000


def estimate_distinct_films(feeds: Feeds) -> DataFrame:
    """Count rows and estimate distinct films per year, for each feed and for ``all`` feeds combined."""
    # Hash titles first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("unified_title"), DISTINCT_SKETCH_LOG_SIZE)
    return (
        listings(feeds)
        .filter(has_valid_key())
        .groupBy("feed", "year")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumn("feed", F.explode(F.array("feed", F.lit("all"))))
        .groupBy("feed", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_films"),
        )
    )


def estimate_feed_overlap(feeds: Feeds) -> DataFrame:
    """Estimate the number of films in the union and intersection of each pair of feeds."""
    log_size = DISTINCT_SKETCH_LOG_SIZE
    films = (
        listings(feeds)
        .filter(has_valid_key())
        .select("feed", F.xxhash64(*FILM_KEY).alias("film"))
    )
    sketches = films.agg(
        *[
            F.theta_sketch_agg(
                F.when(F.col("feed") == name, F.col("film")), log_size
            ).alias(name)
            for name in feeds
        ]
    )

    def estimate_pair(feed_a: str, feed_b: str) -> Column:
        union_size = F.theta_sketch_estimate(F.theta_union(feed_a, feed_b, log_size))
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(feed_a, feed_b)
        )
        return F.struct(
            F.lit(feed_a).alias("feed_a"),
            F.lit(feed_b).alias("feed_b"),
            union_size.alias("approx_union"),
            F.least(intersection_size, union_size).alias("approx_shared"),
        )

    return sketches.select(
        F.inline(
            F.array(
                *[estimate_pair(*names) for names in combinations(sorted(feeds), 2)]
            )
        )
    )


def estimate_money_quantiles(
    films: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each monetary measure per decade. Every estimate is an observed value."""
    # Unlike percentile_approx, the KLL sketch stores bigints; doubles lose precision above 2^53.
    sketches = [
        F.kll_sketch_agg_bigint(measure, QUANTILE_SKETCH_SIZE).alias(measure)
        for measure in MONEY_MEASURES
    ]
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percentiles])
    )
    return (
        films.groupBy(decade().alias("decade"))
        .agg(*sketches)
        .unpivot("decade", list(MONEY_MEASURES), "measure", "sketch")
        .withColumn("films", F.kll_sketch_get_n_bigint("sketch"))
        .filter(F.col("films") > 0)
        .select(
            "decade",
            "measure",
            "films",
            F.posexplode(quantiles).alias("index", "amount"),
        )
        .select(
            "decade",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "films",
            "amount",
        )
    )


def estimate_hot_keys(
    sources: Mapping[str, DataFrame], min_share: float = 0.0075
) -> DataFrame:
    """Find keys estimated to account for at least ``min_share`` of their source's rows with a complete key.

    Each DataFrame in ``sources`` must have raw ``title`` and ``year`` columns. The default threshold is halfway
    between 0.5% and 1%, so sketch error neither drops a key above 1% nor includes one below 0.5%.
    """
    keys = union_tagged(
        {name: df.select(*film_key()) for name, df in sources.items()}, "source"
    )
    # The sketch only accepts primitive types, so encode the composite key as "<year> <title>".
    encoded_key = F.concat_ws(" ", "year", "unified_title")
    top_keys = F.call_function(
        "approx_top_k",
        encoded_key,
        F.lit(int(1 / min_share) + 1),
        F.lit(MAX_TRACKED_KEYS),
    )
    key_parts = F.split("item", " ", 2)
    return (
        keys.filter(has_complete_key())
        .groupBy("source")
        .agg(F.count("*").alias("source_rows"), top_keys.alias("top"))
        .select("source", "source_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("source_rows") * min_share)
        .select(
            "source",
            key_parts[1].alias("unified_title"),
            key_parts[0].cast("int").alias("year"),
            F.col("count").alias("approx_rows"),
            "source_rows",
        )
    )

"""Repair the film table by linking orphan keys (those found in only one feed) to the matching film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import has_valid_key
from reelmerge.functions.text import tokenize_title
from reelmerge.matching import matcher
from reelmerge.models.linear import LinearModel
from reelmerge.operators.frames import union_tagged
from reelmerge.operators.graph import find_terminal_nodes
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.spelling import close_spellings
from reelmerge.plans.films import FEED_BITS, aggregate_films, film_keys
from reelmerge.plans.unify import conform_feeds
from reelmerge.schemas import FILM_KEY
from reelmerge.sources.tables import Feeds
from reelmerge.workspace import materialize

# A false match merges two films' measures, which is worse than leaving one film split across keys.
MIN_PROBABILITY = 0.7


def _find_link_candidates(keys: DataFrame) -> DataFrame:
    """Generate candidate matches for each orphan from the keys missing from its own feed.

    Candidates are within one year of the orphan. Their titles are either within edit distance two of
    the orphan's title, or equal to it after dropping one or more of its trailing words.
    """
    film = F.struct((-F.col("feed_count")).alias("standing"), *FILM_KEY)
    text = F.array_join("words", "")
    titles = keys.select(
        film.alias("film"),
        "feed_mask",
        F.col("year").cast("bigint"),
        text.alias("text"),
    )
    feed_bits = list(FEED_BITS.values())

    def is_missing_from(feed_bit: Column | int) -> Column:
        return F.col("feed_mask").bitwiseAND(feed_bit) == 0

    missing_by_feed = titles.withColumn("feed_bit", F.explode(F.lit(feed_bits))).filter(
        is_missing_from(F.col("feed_bit"))
    )
    # Per year and relaxed title, keep only the highest-precedence key missing from each feed.
    preferred_targets = titles.groupBy("year", "text").agg(
        *[
            F.min(F.when(is_missing_from(bit), _precedence(F.col("film"))))[
                "film"
            ].alias(f"for_{bit}")
            for bit in feed_bits
        ]
    )
    candidate_years = F.sequence(
        F.col("year").cast("bigint") - 1, F.col("year").cast("bigint") + 1
    )
    orphans = keys.filter(F.col("feed_count") == 1).select(
        film.alias("orphan"),
        F.col("feed_mask").alias("feed_bit"),
        "words",
        text.alias("text"),
        F.explode(candidate_years).alias("year"),
    )
    blocking_keys = ["feed_bit", "year"]
    spellings = close_spellings(orphans, missing_by_feed, blocking_keys)
    fuzzy_matches = orphans.join(
        spellings.select(*blocking_keys, "text", "match").distinct(),
        [*blocking_keys, "text"],
    )
    prefixes = orphans.withColumn(
        "kept", F.explode(F.sequence(F.lit(0), F.array_size("words") - 1))
    ).filter("kept > 0")
    candidate_titles = fuzzy_matches.select(
        "orphan", *blocking_keys, F.col("match").alias("text")
    ).union(
        prefixes.select(
            "orphan",
            *blocking_keys,
            F.array_join(F.slice("words", 1, F.col("kept")), ""),
        )
    )
    target = F.coalesce(
        *[F.when(F.col("feed_bit") == bit, F.col(f"for_{bit}")) for bit in feed_bits]
    )
    # Hint a sort-merge join: Spark estimates exploded rows at their pre-explode size and would broadcast them.
    matched = lookup_join(
        candidate_titles.hint("merge"), preferred_targets, ["year", "text"]
    )
    return matched.select("orphan", target.alias("target")).filter(
        F.col("target").isNotNull()
    )


def _precedence(film: Column) -> Column:
    """Build a sort key that ranks films by most feeds, then shortest title, then smallest key.

    Links only point to a key that sorts earlier, so they cannot form a cycle.
    """
    title = film.unified_title
    return F.struct(
        film.standing.alias("standing"),
        F.length(title).alias("length"),
        film.alias("film"),
    )


def suggest_links(
    feeds: Feeds, model: LinearModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the best match for each orphan key, if its probability is at least ``min_probability``."""
    words = tokenize_title(F.col("unified_title"), F.col("year"))
    keys = materialize(film_keys(feeds).withColumn("words", words), "keys").filter(
        F.array_size("words") > 0
    )
    target_has_precedence = _precedence(F.col("target")) < _precedence(F.col("orphan"))
    pairs = (
        _find_link_candidates(keys)
        .filter(target_has_precedence)
        .select(
            "*",
            F.col("orphan.unified_title").alias("left_title"),
            F.col("orphan.year").cast("string").alias("left_year"),
            F.col("target.unified_title").alias("right_title"),
            F.col("target.year").cast("string").alias("right_year"),
        )
    )
    scored = matcher.compare(pairs).select(
        "orphan", "target", matcher.match_probability(model).alias("probability")
    )
    return (
        scored.groupBy("orphan")
        .agg(
            F.min(F.struct((-F.col("probability")).alias("doubt"), "target")).alias(
                "best"
            )
        )
        .select(
            *[f"orphan.{name}" for name in FILM_KEY],
            F.col("best.target.unified_title").alias("linked_title"),
            F.col("best.target.year").alias("linked_year"),
            (-F.col("best.doubt")).alias("match_probability"),
        )
        .filter(F.col("match_probability") >= min_probability)
    )


def repair_films(feeds: Feeds, links: DataFrame) -> DataFrame:
    """Rebuild the film table after remapping linked feed rows to their target keys.

    Rows are rekeyed before aggregation, so source priority and the budget rule apply to the whole film.
    """
    linked_key = F.struct(
        F.col("linked_title").alias("unified_title"), F.col("linked_year").alias("year")
    )
    key_mapping = find_terminal_nodes(
        links.select(F.struct(*FILM_KEY).alias("node"), linked_key.alias("next"))
    ).select("node.*", "end")
    feed_rows = (
        union_tagged(conform_feeds(feeds), "feed")
        .filter(has_valid_key())
        .join(key_mapping, list(FILM_KEY), "left")
    )
    return aggregate_films(
        feed_rows.withColumns(
            {name: F.coalesce(f"end.{name}", name) for name in FILM_KEY}
        )
    )

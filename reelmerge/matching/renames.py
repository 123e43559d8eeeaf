"""Resolve film keys using the editorial log of title and year changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import film_key
from reelmerge.operators.graph import connected_components, find_terminal_nodes
from reelmerge.operators.lookup import lookup_join
from reelmerge.plans.films import max_measure_aggs
from reelmerge.schemas import FIRST_FILM_YEAR, FILM_KEY, MEASURES


def _valid_title_changes(title_changes: DataFrame) -> DataFrame:
    """Return the changes whose ``old`` and ``new`` keys both have a non-null title and year."""

    def is_complete(side: str) -> Column:
        return (
            F.col(f"{side}.unified_title").isNotNull()
            & F.col(f"{side}.year").isNotNull()
        )

    key_columns = [
        F.struct(*film_key(f"{side}_title", f"{side}_year")).alias(side)
        for side in ("old", "new")
    ]
    return title_changes.select(*key_columns, "changed_on").filter(
        is_complete("old") & is_complete("new")
    )


def identity_clusters(title_changes: DataFrame) -> DataFrame:
    """Group keys into connected components of the change graph, each identified by its smallest key."""
    nodes = connected_components(
        _valid_title_changes(title_changes).select(
            F.col("old").alias("a"), F.col("new").alias("b")
        )
    )
    cluster_sizes = nodes.groupBy("root").agg(F.count("*").alias("cluster_size"))
    return lookup_join(nodes, cluster_sizes, ["root"]).select(
        "node.*",
        F.col("root.unified_title").alias("cluster_title"),
        F.col("root.year").alias("cluster_year"),
        "cluster_size",
    )


def resolve_current_titles(title_changes: DataFrame) -> DataFrame:
    """Map each former key to the last key in its chain of changes, or to null if the chain reaches a cycle.

    If a key has several changes, the latest is used. Undated changes are treated as the oldest.
    """
    is_undated = F.col("changed_on").isNull()
    precedence = F.struct(is_undated, -F.unix_date("changed_on"), "new")
    successors = (
        _valid_title_changes(title_changes)
        .filter(F.col("old") != F.col("new"))
        .groupBy(F.col("old").alias("node"))
        .agg(F.min(precedence).new.alias("next"))
    )
    return find_terminal_nodes(successors).select(
        "node.*",
        F.col("end.unified_title").alias("current_title"),
        F.col("end.year").alias("current_year"),
        F.col("hops").cast("int").alias("hops"),
        F.col("end").isNull().alias("cyclic"),
    )


def rekey_films(films: DataFrame, key_mapping: DataFrame) -> DataFrame:
    """Rekey film rows to their ``current_title`` and ``current_year``, and merge rows that then share a key.

    ``key_mapping`` must have at most one row per key. ``merged_keys`` counts the input rows per output row.
    """
    return (
        films.join(key_mapping, list(FILM_KEY), "left")
        .select(
            F.coalesce("current_title", "unified_title").alias("unified_title"),
            F.coalesce("current_year", "year").alias("year"),
            *MEASURES,
        )
        .groupBy(*FILM_KEY)
        .agg(*max_measure_aggs(), F.count("*").alias("merged_keys"))
    )


def merge_renamed(films: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Merge film rows under their current keys, ignoring changes that lead to a cycle or an invalid year."""
    return rekey_films(
        films,
        resolve_current_titles(title_changes).filter(
            F.col("current_year") >= FIRST_FILM_YEAR
        ),
    )

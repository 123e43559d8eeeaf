"""Upsert provider updates into a published, deduplicated film table, rewriting only the changed year partitions.

Updates carry absolute values, so applying them is idempotent. The table does not store update
timestamps: pass all updates since it was built, not just the latest batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import film_key
from reelmerge.functions.measures import finite
from reelmerge.plans.updates import (
    get_latest_grosses,
    latest_update,
    valid_audience_updates,
    valid_box_updates,
)
from reelmerge.schemas import FILMS_SCHEMA, FILM_KEY, MARKETS, MEASURES
from reelmerge.sources import published
from reelmerge.workspace import checkpoint


def upsert_box_updates(updates_df: DataFrame, path: str) -> None:
    """Upsert the latest gross or withdrawal for each film and market into the table at ``path``."""
    _upsert(get_latest_grosses(valid_box_updates(updates_df)), path, _apply_box_changes)


def _apply_box_changes(films: DataFrame) -> DataFrame:
    has_gross = F.coalesce(*[F.col(market)["value"] for market in MARKETS]).isNotNull()
    gross_cols = {
        f"{market}_gross": F.when(
            F.col(market).isNull(), F.col(f"{market}_gross")
        ).otherwise(F.col(market)["value"])
        for market in MARKETS
    }
    return films.filter(F.col("_stored").isNotNull() | has_gross).withColumns(
        gross_cols
    )


def upsert_audience_updates(
    updates_df: DataFrame, box_domestic_df: DataFrame, path: str
) -> None:
    """Upsert the latest non-null value of each audience column into the table at ``path``.

    The domestic gross is left unchanged for films that have a gross in the raw ``box_domestic`` feed.
    """
    audience_measures = {
        "audience_avg_score": finite(F.col("audience_avg_score")),
        "total_audience_ratings": F.col("total_audience_ratings"),
        "domestic_gross": F.col("domestic_gross_p2"),
    }
    latest_df = (
        valid_audience_updates(updates_df)
        .groupBy(*FILM_KEY)
        .agg(
            *[
                latest_update(value, value.isNotNull())["value"].alias(f"new_{name}")
                for name, value in audience_measures.items()
            ]
        )
    )
    box_gross_keys_df = (
        box_domestic_df.filter(F.col("box_office_gross_usd").isNotNull())
        .select(*film_key(), F.lit(True).alias("_outranked"))
        .distinct()
    )
    changes_df = (
        latest_df.join(box_gross_keys_df, list(FILM_KEY), "left")
        .withColumn(
            "new_domestic_gross",
            F.when(F.col("_outranked").isNull(), F.col("new_domestic_gross")),
        )
        .drop("_outranked")
    )
    updated_cols = {name: F.coalesce(f"new_{name}", name) for name in audience_measures}
    _upsert(changes_df, path, lambda films: films.withColumns(updated_cols))


def _upsert(
    source_df: DataFrame, path: str, apply_changes: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert ``source_df``, rewriting only changed year partitions. Both sides have one row per film, so there is no key skew.

    ``apply_changes`` receives ``source_df`` left-joined to the stored measures, with ``_stored`` null for new films.
    """
    spark = source_df.sparkSession
    measures = F.struct(*MEASURES)
    published.resume_rewrite(spark, path)
    source_df = checkpoint(source_df)
    target_df = published.read_table(spark, path, _collect_years(source_df)).withColumn(
        "_stored", measures
    )
    updated_df = apply_changes(source_df.join(target_df, list(FILM_KEY), "left"))
    changed_df = checkpoint(
        updated_df.filter(~measures.eqNullSafe(F.col("_stored"))).select(
            *FILMS_SCHEMA.names
        )
    )
    if years := _collect_years(changed_df):
        unchanged_df = published.read_table(spark, path, years, check=False).join(
            changed_df, list(FILM_KEY), "anti"
        )
        published.rewrite_years(unchanged_df.unionByName(changed_df), path)


def _collect_years(films: DataFrame) -> list[int]:
    return [row.year for row in films.select("year").distinct().collect()]

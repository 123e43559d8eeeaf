"""The business rules that turn five provider feeds into one film table.

``by`` names columns that keep snapshots apart, such as ``delivery_date``: rows that differ in
them never match.
"""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.casts import lenient_cast
from reelmerge.functions.keys import film_key, has_valid_year
from reelmerge.operators.contract import enforce_contract
from reelmerge.operators.merge import (
    MaterializedTables,
    outer_merge,
    resolve_by_priority,
)
from reelmerge.schemas import (
    AUDIENCE,
    BOX_DOMESTIC,
    FEEDS,
    FILMS_SCHEMA,
    FIRST_FILM_YEAR,
    FILM_KEY,
    STRING,
    Feed,
)
from reelmerge.sources.tables import Feeds

# Who is believed about the domestic gross, best first: the box-office provider, then the audience provider.
GROSS_PRIORITY = {
    BOX_DOMESTIC.name: "domestic_gross_p3",
    AUDIENCE.name: "domestic_gross_p2",
}


def measure_columns(feed: Feed) -> list[Column]:
    """A feed's measures under their conformed names; those that arrive as text become numbers."""

    def conformed(name: str, raw: str) -> Column:
        is_text = feed.schema[raw].dataType == STRING
        return (
            lenient_cast(F.col(raw), FILMS_SCHEMA[name].dataType)
            if is_text
            else F.col(raw)
        ).alias(name)

    return [conformed(name, raw) for name, raw in feed.measures.items()]


def conform(raw: DataFrame, feed: Feed, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Give every row of a raw feed the match key and conformed measures, after the ``keep`` columns."""
    return raw.select(
        *keep, *film_key(feed.title_column, feed.year_column), *measure_columns(feed)
    )


def conform_feeds(feeds: Feeds, by: Sequence[str] = ()) -> Feeds:
    return {name: conform(raw, FEEDS[name], by) for name, raw in feeds.items()}


def merge_feeds(feeds: Feeds, by: Sequence[str] = ()) -> DataFrame:
    """Line up the given feeds per film, before source priority and quality rules. Each feed is read once."""
    return outer_merge(list(conform_feeds(feeds, by).values()), [*by, *FILM_KEY])


def merge_valid_years(conformed: Iterable[DataFrame]) -> DataFrame:
    """The merged rows with a valid year. The year is part of the key, so its rule runs before the merge."""
    return outer_merge([feed.filter(has_valid_year()) for feed in conformed], FILM_KEY)


def resolve_domestic_gross(merged: DataFrame) -> DataFrame:
    """Settle the two providers' figures into ``domestic_gross``."""
    return resolve_by_priority(merged, "domestic_gross", list(GROSS_PRIORITY.values()))


def has_valid_budget() -> Column:
    """An unknown budget is acceptable, a negative one is not; never null."""
    return F.col("production_budget").isNull() | (F.col("production_budget") >= 0)


def year_rejection_reason() -> Column:
    """Why a row's year is not valid; null if it is."""
    return F.when(F.col("year").isNull(), "year_missing").when(
        ~has_valid_year(), f"year_before_{FIRST_FILM_YEAR}"
    )


def rejection_reason() -> Column:
    """The first quality rule that a merged row breaks; null if it may be published."""
    return year_rejection_reason().when(~has_valid_budget(), "negative_budget")


def unify(feeds: Feeds) -> DataFrame:
    """The unified film table: match keys, merge, source priority and quality rules.

    A film that any one feed lists is kept. Repeated rows multiply; ``films.film_rows`` gives one
    row per film instead.
    """
    return _build_unified(merge_valid_years(conform_feeds(feeds).values()))


def unify_with_lineage(feeds: Feeds) -> DataFrame:
    """The unified rows, each with the feeds it came from and the provider of its domestic gross."""
    return _build_unified_with_lineage(
        merge_valid_years(_conform_with_flags(feeds)), feeds
    )


class MaterializedFeeds:
    """The feeds, read, conformed and stored once, for a job that wants several tables from them.

    All results come from the same snapshot, even if the providers' files change in between.
    """

    def __init__(self, feeds: Feeds) -> None:
        self._names = list(feeds)
        self._tables = MaterializedTables(_conform_with_flags(feeds))

    def merged(self, names: Iterable[str] = ()) -> DataFrame:
        """What ``merge_feeds`` gives for the named feeds, or for all."""
        merged = self._tables.merge(
            FILM_KEY, only=[self._names.index(name) for name in names]
        )
        return merged.drop(*map(_feed_flag_name, self._names))

    def unified(self) -> DataFrame:
        """What ``unify`` gives."""
        return _build_unified(self._tables.merge(FILM_KEY, where=has_valid_year()))

    def unified_with_lineage(self) -> DataFrame:
        """What ``unify_with_lineage`` gives."""
        return _build_unified_with_lineage(
            self._tables.merge(FILM_KEY, where=has_valid_year()), self._names
        )


def _feed_flag_name(feed_name: str) -> str:
    return f"in_{feed_name}"


def _conform_with_flags(feeds: Feeds) -> list[DataFrame]:
    return [
        conform(raw, FEEDS[name], [F.lit(True).alias(_feed_flag_name(name))])
        for name, raw in feeds.items()
    ]


def _filter_valid_budget(merged: DataFrame) -> DataFrame:
    # The budget rule must follow the merge: it rejects the other providers' values too, which would
    # otherwise survive without a budget.
    return merged.filter(has_valid_budget())


def _build_unified(merged: DataFrame) -> DataFrame:
    return enforce_contract(
        resolve_domestic_gross(_filter_valid_budget(merged)), FILMS_SCHEMA
    )


def _build_unified_with_lineage(
    merged: DataFrame, feed_names: Iterable[str]
) -> DataFrame:
    preferred, fallback = (F.col(column) for column in GROSS_PRIORITY.values())
    sources = [
        F.when(F.col(column).isNotNull(), name)
        for name, column in GROSS_PRIORITY.items()
    ]
    lineage = {
        **{flag: F.col(flag).isNotNull() for flag in map(_feed_flag_name, feed_names)},
        "gross_source": F.coalesce(*sources),
        "overruled_gross": F.when(preferred != fallback, fallback),
    }
    return resolve_domestic_gross(
        _filter_valid_budget(merged).withColumns(lineage)
    ).select(*FILMS_SCHEMA.names, *lineage)


def stamp_ingestion(df: DataFrame, at: datetime.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: the instant ``at``, or now. It stays the same in every later action."""
    instant = at or datetime.datetime.now(datetime.timezone.utc)
    if instant.tzinfo is None:
        raise ValueError("the ingestion time needs a time zone")
    return df.withColumn("ingestion_timestamp", F.lit(instant))

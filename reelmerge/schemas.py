"""Explicit schemas for all of the library's inputs and published outputs. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The published film table: the join key followed by nine measures.
FILMS_SCHEMA = schema_of(
    unified_title=STRING,
    year=INT,
    critic_score_pct=INT,
    top_critic_score=DOUBLE,
    total_critic_reviews=INT,
    audience_avg_score=DOUBLE,
    total_audience_ratings=LONG,
    domestic_gross=LONG,
    international_gross=LONG,
    production_budget=LONG,
    marketing_spend=LONG,
)
FILM_KEY = ("unified_title", "year")
MEASURES = tuple(name for name in FILMS_SCHEMA.names if name not in FILM_KEY)
MONEY_MEASURES = (
    "domestic_gross",
    "international_gross",
    "production_budget",
    "marketing_spend",
)
MARKETS = ("domestic", "international")

# The year of the oldest surviving film; anything earlier is a data error.
FIRST_FILM_YEAR = 1888


@dataclass(frozen=True)
class Feed:
    """A provider feed definition. The first two columns are the film's title and year, as strings."""

    name: str
    path: str
    format: str
    schema: StructType
    measures: Mapping[str, str]

    @property
    def title_column(self) -> str:
        return self.schema.names[0]

    @property
    def year_column(self) -> str:
        return self.schema.names[1]


# Provider file names and schemas. `measures` maps each conformed column to its raw column.
# Both the audience provider (p2) and the box-office provider (p3) report a domestic gross.
CRITICS = Feed(
    name="critics",
    path="critics.csv",
    format="csv",
    schema=schema_of(
        movie_title=STRING,
        release_year=STRING,
        critic_score_percentage=STRING,
        top_critic_score=STRING,
        total_critic_reviews_counted=STRING,
    ),
    measures={
        "critic_score_pct": "critic_score_percentage",
        "top_critic_score": "top_critic_score",
        "total_critic_reviews": "total_critic_reviews_counted",
    },
)
AUDIENCE = Feed(
    name="audience",
    path="audience/audience.json",
    format="json",
    schema=schema_of(
        title=STRING,
        year=STRING,
        audience_avg=DOUBLE,
        audience_count=LONG,
        domestic_gross=LONG,
    ),
    measures={
        "audience_avg_score": "audience_avg",
        "total_audience_ratings": "audience_count",
        "domestic_gross_p2": "domestic_gross",
    },
)
BOX_DOMESTIC = Feed(
    name="box_domestic",
    path="box_domestic.csv",
    format="csv",
    schema=schema_of(title=STRING, year=STRING, box_office_gross_usd=LONG),
    measures={"domestic_gross_p3": "box_office_gross_usd"},
)
BOX_INTERNATIONAL = Feed(
    name="box_international",
    path="box_international.csv",
    format="csv",
    schema=BOX_DOMESTIC.schema,
    measures={"international_gross": "box_office_gross_usd"},
)
FINANCIALS = Feed(
    name="financials",
    path="financials.csv",
    format="csv",
    schema=schema_of(title=STRING, year=STRING, budget=LONG, marketing=LONG),
    measures={"production_budget": "budget", "marketing_spend": "marketing"},
)

FEEDS = {
    feed.name: feed
    for feed in (CRITICS, AUDIENCE, BOX_DOMESTIC, BOX_INTERNATIONAL, FINANCIALS)
}
CSV_FEEDS = {name: feed for name, feed in FEEDS.items() if feed.format == "csv"}
BOX_OFFICE_FEEDS = (BOX_DOMESTIC.name, BOX_INTERNATIONAL.name, FINANCIALS.name)

UPDATE_TABLES = ("audience_updates", "box_updates")
_UPDATE_METADATA_FIELDS = {
    "update_id": LONG,
    "sent_at": TIMESTAMP,
    "received_at": TIMESTAMP,
}

# Schemas of the Parquet tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    "csv_lines": schema_of(
        file_id=LONG, line_no=INT, delivery_date=DATE, feed=STRING, line_text=STRING
    ),
    "audience_files": schema_of(file_id=LONG, delivery_date=DATE, body=STRING),
    "audience_updates": schema_of(
        **_UPDATE_METADATA_FIELDS,
        **{field.name: field.dataType for field in AUDIENCE.schema}
    ),
    "box_updates": schema_of(
        **_UPDATE_METADATA_FIELDS,
        market=STRING,
        change_kind=STRING,
        title=STRING,
        year=STRING,
        box_office_gross_usd=LONG
    ),
    "title_changes": schema_of(
        old_title=STRING,
        old_year=STRING,
        new_title=STRING,
        new_year=STRING,
        changed_on=DATE,
    ),
    "match_labels": schema_of(
        pair_id=LONG,
        left_title=STRING,
        left_year=STRING,
        right_title=STRING,
        right_year=STRING,
        same_film=BOOLEAN,
    ),
}

"""Parse daily deliveries landed as raw text, with one row per CSV line or JSON file."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmerge.functions.casts import strict_amount
from reelmerge.schemas import AUDIENCE, CSV_FEEDS, FEEDS, STRING, Feed
from reelmerge.sources.tables import Feeds, read_table

# Matches a double-quoted field in which a backslash escapes the next character.
QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'
# Spark's CSV parser throws on lines with more than 20,480 fields, even in PERMISSIVE mode. Lines
# long enough to hit that limit have their extra fields truncated before parsing.
_LONG_LINE_THRESHOLD = 20_000

# By default, Spark's parser accepts single quotes and unquoted NaN, which are not valid JSON.
_STANDARD_QUOTES = {"allowSingleQuotes": "false"}
_STANDARD_JSON = {**_STANDARD_QUOTES, "allowNonNumericNumbers": "false"}


def filter_data_lines(csv_lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return csv_lines.filter(
        (F.col("line_no") != 1) & F.col("line_text").rlike(r"[^\x00-\x20]")
    )


def with_csv_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parse ``line_text`` into string columns by position. Missing and empty fields are null."""
    schema = ", ".join(f"{name} string" for name in columns)
    field_regex = f"(?:{QUOTED_FIELD})?+[^,]*+"
    truncated_line = F.regexp_extract(
        "line_text", rf"(?s)\A{field_regex}(?:,{field_regex}){{0,{len(columns)}}}", 0
    )
    line = F.when(
        F.octet_length("line_text") > _LONG_LINE_THRESHOLD, truncated_line
    ).otherwise(F.col("line_text"))
    fields = F.from_csv(line, schema)
    # Use a generator so that downstream filters and projections do not each re-parse the line.
    return lines.select("*", F.inline(F.array(fields)))


def parse_csv_feed(csv_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's records into its declared schema, keeping ``delivery_date``."""
    parsed = with_csv_fields(
        filter_data_lines(csv_lines.filter(F.col("feed") == feed.name)),
        feed.schema.names,
    )
    return parsed.select(
        "delivery_date",
        *[
            (
                field.name
                if field.dataType == STRING
                else strict_amount(F.col(field.name)).alias(field.name)
            )
            for field in feed.schema
        ],
    )


def is_blank_json() -> Column:
    return ~F.col("body").rlike(r"[^ \t\r\n]")


def with_audience_records(audience_files: DataFrame) -> DataFrame:
    """Add a ``records`` column with the objects in each file's first JSON value, or null if it is malformed.

    Fields are matched by exact name. Missing or mistyped fields are null, except that a title or year
    of any type is kept as its JSON text, and a score may be a quoted "NaN" or infinity.
    """
    # The option that rejects unquoted NaN also nulls quoted NaN, so the few affected files are parsed twice.
    has_non_finite = (
        F.col("body").contains("NaN")
        | F.col("body").contains("INF")
        | F.col("body").contains("Infinity")
    )
    is_invalid = F.when(
        has_non_finite,
        F.from_json("body", "array<struct<title: string>>", _STANDARD_JSON).isNull(),
    )
    parsed = F.when(
        ~is_invalid.eqNullSafe(True),
        F.from_json("body", ArrayType(AUDIENCE.schema), _STANDARD_QUOTES),
    )
    all_objects = F.forall("records", lambda record: record.isNotNull())
    return audience_files.withColumn("records", F.explode(F.array(parsed))).withColumn(
        "records", F.when(all_objects, F.col("records"))
    )


def parse_audience_files(audience_files: DataFrame) -> DataFrame:
    """Parse audience records, keeping ``file_id`` and ``delivery_date``. A malformed file yields one null record."""
    files = with_audience_records(audience_files.filter(~is_blank_json()))
    one_null_record = F.array(F.lit(None).cast(AUDIENCE.schema))
    return files.select(
        "file_id", "delivery_date", F.inline(F.coalesce("records", one_null_record))
    )


@dataclass(frozen=True)
class Deliveries:
    """A collection of deliveries. Each date is a full snapshot of all five feeds."""

    csv_lines: DataFrame
    audience_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        return cls(
            read_table(spark, data_dir, "csv_lines"),
            read_table(spark, data_dir, "audience_files"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.csv_lines.sparkSession

    def on(self, *dates: datetime.date) -> "Deliveries":
        """Filter to the given delivery dates."""
        return self._where(F.col("delivery_date").isin(*dates))

    def after(self, date: datetime.date) -> "Deliveries":
        return self._where(F.col("delivery_date") > date)

    def _where(self, wanted: Column) -> "Deliveries":
        return Deliveries(
            self.csv_lines.filter(wanted), self.audience_files.filter(wanted)
        )

    def feeds(self) -> Feeds:
        """Return the five raw feeds, each with a ``delivery_date`` column."""
        parsed = {
            name: parse_csv_feed(self.csv_lines, feed)
            for name, feed in CSV_FEEDS.items()
        }
        parsed[AUDIENCE.name] = parse_audience_files(self.audience_files)
        return {name: parsed[name] for name in FEEDS}

    def missing_feeds(self) -> dict[datetime.date, list[str]]:
        """Return the missing feeds for each delivery date, in date order, without scanning the raw text columns."""
        csv_feed = F.when(F.col("feed").isin(*CSV_FEEDS), F.col("feed"))
        arrivals = self.csv_lines.select("delivery_date", csv_feed.alias("feed")).union(
            self.audience_files.select("delivery_date", F.lit(AUDIENCE.name))
        )
        feeds_by_date = (
            arrivals.groupBy("delivery_date").agg(F.collect_set("feed")).collect()
        )
        return {
            date: [name for name in FEEDS if name not in received]
            for date, received in sorted(feeds_by_date)
        }

    def complete_dates(self) -> list[datetime.date]:
        """Return the sorted dates on which all five feeds arrived."""
        return [date for date, missing in self.missing_feeds().items() if not missing]

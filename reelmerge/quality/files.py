"""Detect errors in raw deliveries that the permissive readers silently ignore."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.casts import strict_amount
from reelmerge.functions.keys import extract_year, has_valid_key
from reelmerge.functions.measures import safe_divide
from reelmerge.operators.frames import union_tagged
from reelmerge.plans.unify import conform
from reelmerge.schemas import CSV_FEEDS, FEEDS, FIRST_FILM_YEAR, STRING
from reelmerge.sources import folders
from reelmerge.sources.deliveries import (
    QUOTED_FIELD,
    Deliveries,
    filter_data_lines,
    is_blank_json,
    with_audience_records,
    with_csv_fields,
)


def _value_for_feed(values_by_feed: dict[str, Column]) -> Column:
    """Return the value mapped to the row's feed, or null if the feed is not in the mapping."""
    return F.coalesce(
        *[
            F.when(F.col("feed") == name, value)
            for name, value in values_by_feed.items()
        ]
    )


def malformed_lines(csv_lines: DataFrame) -> DataFrame:
    """Return CSV lines the reader would pad, truncate or partially null, with the first failure reason."""
    fields = [
        f"_field_{index}"
        for index in range(max(len(feed.schema) for feed in CSV_FEEDS.values()))
    ]
    parsed_lines = with_csv_fields(
        filter_data_lines(csv_lines.filter(F.col("feed").isin(*CSV_FEEDS))), fields
    )
    expected_count = _value_for_feed(
        {name: F.lit(len(feed.schema)) for name, feed in CSV_FEEDS.items()}
    )
    bad_number_flags = [
        F.col("feed").isin(amount_feeds)
        & F.col(field).isNotNull()
        & strict_amount(F.col(field)).isNull()
        for index, field in enumerate(fields)
        if (amount_feeds := _feeds_with_amount_at(index))
    ]
    reason = (
        F.when(F.col("field_count") < expected_count, "too_few_fields")
        .when(F.col("field_count") > expected_count, "too_many_fields")
        .when(F.greatest(*bad_number_flags), "bad_number")
    )
    delimiters = F.regexp_replace("line_text", f"(?s)(?<![^,]){QUOTED_FIELD}|[^,]+", "")
    return (
        parsed_lines.withColumn("field_count", F.length(delimiters) + 1)
        .select(*csv_lines.columns, "field_count", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _feeds_with_amount_at(index: int) -> list[str]:
    return [
        name
        for name, feed in CSV_FEEDS.items()
        if index < len(feed.schema) and feed.schema[index].dataType != STRING
    ]


def quarantine_lines(csv_lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine directory with the malformed lines and return the written data."""
    malformed_df = malformed_lines(csv_lines)
    folders.overwrite_writer(malformed_df).parquet(quarantine_dir)
    return malformed_df.sparkSession.read.schema(malformed_df.schema).parquet(
        quarantine_dir
    )


def audit_audience_files(audience_files: DataFrame) -> DataFrame:
    """Classify each JSON file as ``empty``, ``unreadable``, ``extra_content`` or ``ok``."""

    def wrapped_array_length(padding: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), "body", F.lit(f"{padding}]")))

    # A file is a single JSON value if it parses as one element when wrapped in an array. Check two
    # paddings because an unmatched bracket could close the array early at exactly the expected length.
    is_single_value = (wrapped_array_length("") == 1) & (
        wrapped_array_length(",0") == 2
    )
    status = (
        F.when(is_blank_json(), "empty")
        .when(F.col("records").isNull(), "unreadable")
        .when(is_single_value, "ok")
        .otherwise("extra_content")
    )
    keyed_records = F.filter(
        "records",
        lambda record: record.title.isNotNull()
        & (extract_year(record.year) >= FIRST_FILM_YEAR),
    )
    return with_audience_records(audience_files).select(
        "file_id",
        "delivery_date",
        status.alias("status"),
        F.coalesce(F.array_size("records"), F.lit(0))
        .cast("bigint")
        .alias("records_read"),
        F.coalesce(F.array_size(keyed_records), F.lit(0))
        .cast("bigint")
        .alias("records_keyed"),
    )


def header_drift(csv_lines: DataFrame) -> DataFrame:
    """Report whether each header matches its feed's schema and is new since the previous delivery.

    Columns are mapped by position, so a changed header is the only sign that they were reordered.
    """
    headers = (
        csv_lines.filter(F.col("line_no") == 1)
        .groupBy("feed", "delivery_date", F.col("line_text").alias("header"))
        .agg(F.count("*").alias("file_count"))
    )
    previous_delivery = F.lag("delivery_date").over(
        Window.partitionBy("feed").orderBy("delivery_date")
    )
    delivery_dates = (
        headers.select("feed", "delivery_date")
        .distinct()
        .withColumn("previous_date", previous_delivery)
    )
    last_seen = F.lag("delivery_date").over(
        Window.partitionBy("feed", "header").orderBy("delivery_date")
    )
    expected_header = _value_for_feed(
        {name: F.lit(",".join(feed.schema.names)) for name, feed in CSV_FEEDS.items()}
    )
    return headers.join(delivery_dates, ["feed", "delivery_date"]).select(
        *headers.columns,
        F.col("header").eqNullSafe(expected_header).alias("matches_schema"),
        (~last_seen.eqNullSafe(F.col("previous_date"))).alias("is_new"),
    )


def delivery_volumes(deliveries: Deliveries, tolerance_percent: int = 10) -> DataFrame:
    """Compare each feed's record count per delivery with its previous non-empty delivery.

    A feed is flagged as suspect if it has no records or its count changed by more than the tolerance.
    Low ``keyed_records`` or high ``empty_records`` indicates that the provider's columns have shifted.
    """

    def flag_records(name: str, raw_df: DataFrame) -> DataFrame:
        is_empty = F.coalesce(*FEEDS[name].measures).isNull()
        conformed_df = conform(raw_df, FEEDS[name], ["delivery_date"])
        return conformed_df.select(
            "delivery_date",
            has_valid_key().alias("is_keyed"),
            is_empty.alias("is_empty"),
        )

    def count_records(name: str) -> Column:
        in_feed = F.col("feed") == name
        return F.struct(
            F.lit(name).alias("feed"),
            F.count_if(in_feed).alias("records"),
            F.count_if(in_feed & F.col("is_keyed")).alias("keyed_records"),
            F.count_if(in_feed & F.col("is_empty")).alias("empty_records"),
        )

    history_window = (
        Window.partitionBy("feed")
        .orderBy("delivery_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_count = F.col("records")
    previous_count = F.col("previous_records")
    exceeds_tolerance = (
        F.abs(record_count - previous_count) * 100 > previous_count * tolerance_percent
    )
    return (
        union_tagged(
            {name: flag_records(name, df) for name, df in deliveries.feeds().items()},
            "feed",
        )
        .groupBy("delivery_date")
        .agg(F.array(*map(count_records, FEEDS)).alias("feeds"))
        .select("delivery_date", F.inline("feeds"))
        .select(
            "feed",
            "delivery_date",
            record_count,
            "keyed_records",
            "empty_records",
            F.last(F.nullifzero(record_count), ignorenulls=True)
            .over(history_window)
            .alias("previous_records"),
        )
        .withColumn(
            "change", safe_divide(record_count - previous_count, previous_count)
        )
        .withColumn(
            "is_suspect", (record_count == 0) | exceeds_tolerance.eqNullSafe(True)
        )
    )

"""Value checks for failed casts, out-of-range values and conflicts between providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelmerge.functions.keys import has_valid_key
from reelmerge.functions.measures import (
    critic_pct_in_range,
    exact,
    safe_divide,
    score_in_range,
)
from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.operators.ranking import exact_percentiles
from reelmerge.plans.unify import conform_feeds, measure_columns
from reelmerge.schemas import (
    CRITICS,
    DOUBLE,
    FEEDS,
    FILM_KEY,
    LONG,
    MONEY_MEASURES,
    STRING,
    schema_of,
)
from reelmerge.sources.tables import Feeds
from reelmerge.workspace import checkpoint


def audit_critic_casts(critics: DataFrame) -> DataFrame:
    """Return the raw critic rows with their cast metrics and the number of failed casts per row."""

    def raw_alias(raw_name: str) -> str:
        return f"{raw_name}_raw" if raw_name in CRITICS.measures else raw_name

    cast_failures = [
        (F.col(raw_alias(raw)).isNotNull() & F.col(name).isNull()).cast("int")
        for name, raw in CRITICS.measures.items()
    ]
    raw_columns = [F.col(raw).alias(raw_alias(raw)) for raw in CRITICS.schema.names]
    return critics.select(*raw_columns, *measure_columns(CRITICS)).withColumn(
        "failed_casts", sum(cast_failures)
    )


def profile_columns(feeds: Feeds) -> DataFrame:
    """Compute each raw column's null count, distinct count, top value frequency and maximum string length."""
    columns = [(name, field) for name in feeds for field in FEEDS[name].schema]
    value_types = {"text": STRING, "whole": LONG, "real": DOUBLE}

    def to_value_struct(index: int, field: StructField) -> Column:
        """Put a column's value in the struct field for its type, so all columns can be counted in one shuffle."""
        values = [
            (
                F.col(field.name)
                if field.dataType == data_type
                else F.lit(None).cast(data_type)
            ).alias(value_col)
            for value_col, data_type in value_types.items()
        ]
        return F.struct(F.lit(index).alias("column_id"), *values)

    def unpivot_feed(feed: str) -> DataFrame:
        value_structs = [
            to_value_struct(index, field)
            for index, (name, field) in enumerate(columns)
            if name == feed
        ]
        return feeds[feed].select(F.inline(F.array(*value_structs)))

    unpivoted_df = union_all(map(unpivot_feed, feeds))
    has_value = (
        F.col("text").isNotNull()
        | F.col("whole").isNotNull()
        | F.col("real").isNotNull()
    )
    count_aggs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(~has_value, F.col("count"))),
        "distinct_count": F.count_if(has_value),
        "top_count": F.max(F.when(has_value, F.col("count"))),
    }
    profile = (
        unpivoted_df.groupBy("column_id", *value_types)
        .count()
        .groupBy("column_id")
        .agg(
            *[expr.alias(name) for name, expr in count_aggs.items()],
            F.max(F.length("text")).alias("max_length"),
        )
    )
    column_lookup = create_local_df(
        unpivoted_df.sparkSession,
        [(index, feed, field.name) for index, (feed, field) in enumerate(columns)],
        schema_of(column_id=LONG, feed=STRING, column_name=STRING),
    )
    return (
        column_lookup.join(profile, "column_id", "left")
        .drop("column_id")
        .fillna(0, list(count_aggs))
    )


def count_range_violations(unified: DataFrame) -> DataFrame:
    """Count published rows with a missing title or out-of-range value, per year and rule."""
    rules = {
        "title_missing": F.coalesce("unified_title", F.lit("")).isin("", " "),
        "critic_pct_range": ~critic_pct_in_range(),
        "top_score_range": ~score_in_range("top_critic_score"),
        "audience_score_range": ~score_in_range("audience_avg_score"),
        "negative_count": F.least("total_critic_reviews", "total_audience_ratings") < 0,
        "negative_money": F.least(
            "domestic_gross", "international_gross", "marketing_spend"
        )
        < 0,
    }
    return (
        unified.groupBy("year")
        .agg(
            F.count("*").alias("year_rows"),
            *[F.count_if(violated).alias(rule) for rule, violated in rules.items()],
        )
        .unpivot(["year", "year_rows"], list(rules), "rule", "violations")
        .filter(F.col("violations") > 0)
        .select("year", "rule", "violations", "year_rows")
    )


def find_gross_conflicts(feeds: Feeds, tolerance_percent: int = 1) -> DataFrame:
    """Find films whose domestic gross in ``audience`` and ``box_domestic`` differs by more than the tolerance."""
    abs_box_gross = F.abs(exact("box_gross"))
    return (
        union_all(conform_feeds(feeds).values())
        .filter(
            F.coalesce("domestic_gross_p3", "domestic_gross_p2").isNotNull()
            & has_valid_key()
        )
        .groupBy(*FILM_KEY)
        .agg(
            F.max("domestic_gross_p3").alias("box_gross"),
            F.max("domestic_gross_p2").alias("audience_gross"),
        )
        .withColumn("difference", exact("audience_gross") - exact("box_gross"))
        .filter(F.abs("difference") * 100 > abs_box_gross * tolerance_percent)
        .withColumn("relative_gap", safe_divide(F.col("difference"), abs_box_gross))
    )


def find_unit_errors(films: DataFrame, factor: int = 100) -> DataFrame:
    """Find positive amounts that are more than ``factor`` times above or below their year's median."""
    money_df = checkpoint(films.select(*FILM_KEY, *MONEY_MEASURES))
    amounts = money_df.unpivot(
        list(FILM_KEY), list(MONEY_MEASURES), "measure", "amount"
    ).filter(F.col("amount") > 0)
    medians = exact_percentiles(
        amounts, ["year", "measure"], "amount", {"year_median": 50}
    )
    amount = exact("amount")
    median = exact("year_median")
    direction = F.when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        amounts.join(medians, ["year", "measure"])
        .select(
            *FILM_KEY, "measure", "amount", "year_median", direction.alias("direction")
        )
        .filter(F.col("direction").isNotNull())
    )

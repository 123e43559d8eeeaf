"""Helpers for building small tables and comparing results."""

import datetime
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import CSV_FEEDS, FEEDS, TABLE_SCHEMAS
from reelmerge.sources.tables import Feeds

Rows = Sequence[Sequence]


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(
    day: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime.datetime:
    """Return a UTC timestamp in March 2026."""
    return datetime.datetime(
        2026, 3, day, hour, minute, 0, microsecond, datetime.timezone.utc
    )


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def make_feeds(spark: SparkSession, **rows: Rows) -> Feeds:
    """Build DataFrames for all five feeds. Unspecified feeds are empty."""
    return {name: table(spark, name, rows.get(name, [])) for name in FEEDS}


def make_feed_rows(*films: tuple[str, int, dict]) -> dict[str, list[tuple]]:
    """Build raw feed rows from (title, year, metrics) tuples. A film appears only in feeds it has metrics for."""
    metrics_by_feed = {
        "critics": ["pct"],
        "audience": ["score", "ratings"],
        "box_domestic": ["home"],
        "box_international": ["abroad"],
        "financials": ["budget", "marketing"],
    }
    return {
        feed: [
            (
                title,
                str(year),
                *[
                    str(metrics[name]) if feed == "critics" else metrics.get(name)
                    for name in names
                ],
            )
            for title, year, metrics in films
            if metrics.keys() & names
        ]
        for feed, names in metrics_by_feed.items()
    }


def make_delivery_rows(
    feeds_by_day: dict[int, dict[str, list[str] | None]],
) -> dict[str, list[tuple]]:
    """Build delivery rows from CSV lines or JSON bodies, keyed by day of March 2026.

    Unspecified feeds are delivered empty. A CSV feed set to None is not delivered.
    """
    lines, files = [], []
    for day, feeds in feeds_by_day.items():
        date = at(day).date()
        for feed in CSV_FEEDS:
            if feeds.get(feed, []) is not None:
                file_id = len(lines)
                lines += [
                    (file_id, n, date, feed, line)
                    for n, line in enumerate(["header", *feeds.get(feed, [])], 1)
                ]
        files += [
            (day * 100 + n, date, body)
            for n, body in enumerate(feeds.get("audience", ["[]"]))
        ]
    return {"csv_lines": lines, "audience_files": files}


def write_rows(path: Path, name: str, rows: Rows) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the directory path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _mask_doubles(row: tuple) -> tuple:
    """Replace finite doubles with a placeholder and non-finite ones with their repr, so NaNs compare equal."""

    def mask_value(value: object) -> object:
        if isinstance(value, float):
            return "finite" if math.isfinite(value) else repr(value)
        return value

    return tuple(map(mask_value, row))


def _group_doubles_by_masked_row(
    rows: Iterable[tuple],
) -> dict[tuple, list[list[float]]]:
    grouped: dict[tuple, list[list[float]]] = {}
    for row in rows:
        doubles = [
            value for value in row if isinstance(value, float) and math.isfinite(value)
        ]
        grouped.setdefault(_mask_doubles(row), []).append(doubles)
    return grouped


def assert_same_rows(
    actual: DataFrame | pa.Table | Rows, expected: DataFrame | pa.Table | Rows
) -> None:
    """Assert that the rows match, including duplicates, in any order and with a 1e-9 tolerance for doubles."""
    actual_rows, expected_rows = (
        (
            collect_rows(data)
            if isinstance(data, (DataFrame, pa.Table))
            else list(map(tuple, data))
        )
        for data in (actual, expected)
    )
    actual_counts = Counter(map(_mask_doubles, actual_rows))
    expected_counts = Counter(map(_mask_doubles, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    message = f"{len(unexpected)} unexpected: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
    assert not unexpected and not missing, message
    expected_doubles = _group_doubles_by_masked_row(expected_rows)
    for masked_row, doubles in _group_doubles_by_masked_row(actual_rows).items():
        for left, right in zip(sorted(doubles), sorted(expected_doubles[masked_row])):
            assert all(
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                for a, b in zip(left, right)
            ), (masked_row, left, right)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""

    def get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
        return [
            (
                field.name,
                "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
            )
            for field in arrow_table.schema
        ]

    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After execution, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_and_get_plan(df: DataFrame) -> str:
    """Run ``df`` and return its plan."""
    df.collect()
    return get_executed_plan(df)

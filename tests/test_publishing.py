"""Test how publishing jobs modify stored tables: idempotency, failure recovery and preservation of unchanged files."""

import datetime
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmerge.operators.contract import ContractError
from reelmerge.operators.frames import create_local_df
from reelmerge.plans import guarded, history, jobs, publish, registry, upserts
from reelmerge.plans.unify import unify
from reelmerge.schemas import FILMS_SCHEMA
from reelmerge.sources import layouts, published
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.files import MissingFeedError
from reelmerge.specs import sql_spec
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_delivery_rows,
    make_feeds,
    collect_rows,
    table,
    write_data_dir,
)


def day(number: int) -> datetime.date:
    return datetime.date(2026, 3, number)


def film(title: str, year: int, **measures) -> tuple:
    return tuple(
        {"unified_title": title, "year": year, **measures}.get(name)
        for name in FILMS_SCHEMA.names
    )


def list_files_by_year(path: Path) -> dict[str, set[str]]:
    return {
        year_dir.name: {file.name for file in year_dir.glob("*.parquet")}
        for year_dir in path.glob("year=*")
    }


def make_deliveries(
    spark, feeds_by_day: dict[int, dict[str, list[str] | None]]
) -> Deliveries:
    return Deliveries(
        **{
            name: table(spark, name, rows)
            for name, rows in make_delivery_rows(feeds_by_day).items()
        }
    )


def test_write_table_splits_only_large_partitions_into_multiple_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    films_df = spark.range(0, 100_000, 1, 16).select(
        F.sha1(F.col("id").cast("string")).alias("unified_title"),
        F.when(F.col("id") < 10, 1990).otherwise(2025).alias("year"),
    )
    published.write_table(
        films_df.unionByName(
            create_local_df(spark, [], FILMS_SCHEMA), allowMissingColumns=True
        ),
        str(tmp_path),
    )
    files = list_files_by_year(tmp_path)
    assert len(files["year=1990"]) == 1 and len(files["year=2025"]) > 4
    assert published.read_table(spark, str(tmp_path)).count() == 100_000


def test_read_table_prunes_year_partitions(spark, tmp_path):
    published.write_table(
        create_local_df(spark, [film("a", 2001), film("b", 2003)], FILMS_SCHEMA),
        str(tmp_path),
    )
    (tmp_path / "year=1999").mkdir()
    (tmp_path / "year=1999" / "part-0.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    assert collect_rows(
        published.read_table(spark, str(tmp_path), range(2000, 2003))
    ) == [film("a", 2001)]
    assert collect_rows(published.read_table(spark, str(tmp_path), [2002])) == []
    with pytest.raises(FileNotFoundError):
        published.read_table(spark, str(tmp_path / "elsewhere"))


def test_schema_is_validated_on_write_and_read(spark, tmp_path):
    invalid_df = create_local_df(spark, [film("a", 2001)], FILMS_SCHEMA).drop(
        "marketing_spend"
    )
    with pytest.raises(ContractError, match="marketing_spend"):
        published.write_table(invalid_df, str(tmp_path))
    invalid_df.write.partitionBy("year").parquet(str(tmp_path / "foreign"))
    with pytest.raises(ContractError, match="marketing_spend"):
        published.read_table(spark, str(tmp_path / "foreign"))


def test_daily_runs_overwrite_table_unless_feed_is_missing(spark, tmp_path):
    path = str(tmp_path)
    deliveries = make_deliveries(
        spark,
        {
            2: {"box_domestic": ["Old,1990,1"]},
            3: {"box_domestic": ["Lost,1995,2"], "critics": None},
            4: {"box_domestic": ["New,2001,3"], "audience": ["[{"]},
            5: {"box_domestic": ["Lost,1995,4"], "audience": []},
        },
    )
    assert publish.run_deliveries(deliveries, path, catch_up=True) == [day(2), day(4)]
    files_before = list_files_by_year(tmp_path)
    for incomplete_date in (day(5), day(6)):
        with pytest.raises(MissingFeedError):
            publish.run_delivery(deliveries, incomplete_date, path)
    assert list_files_by_year(tmp_path) == files_before
    assert publish.run_deliveries(deliveries, path) == [day(4)]
    assert collect_rows(published.read_table(spark, path)) == [
        film("new", 2001, domestic_gross=3)
    ]


def test_publish_overwrites_both_table_and_quarantine(spark, tmp_path):
    output_path = str(tmp_path / "films")
    quarantine_path = str(tmp_path / "quarantine")
    publish.publish_with_quarantine(
        make_feeds(spark, box_domestic=[("stale", "1990", 1), ("stale", "16", 1)]),
        output_path,
        quarantine_path,
    )
    feeds = make_feeds(
        spark,
        box_domestic=[("a", "2001", 1), ("b", None, 2)],
        financials=[("a", "2001", -1, 0), ("a", "2001", 5, 0)],
    )
    rejected_df = publish.publish_with_quarantine(feeds, output_path, quarantine_path)
    assert_same_rows(
        rejected_df.select("unified_title", "domestic_gross", "reason"),
        [("a", 1, "negative_budget"), ("b", 2, "year_missing")],
    )
    assert_same_rows(published.read_table(spark, output_path), unify(feeds))


def test_guarded_publishing_keeps_the_last_good_table(spark, tmp_path):
    path = str(tmp_path)
    deliveries = make_deliveries(
        spark,
        {
            2: {"box_domestic": ["Good,2001,1", "Malformed,but,sound,$"]},
            3: {"box_domestic": ["Held,2001,2"], "financials": None},
            4: {"box_domestic": ["Held,2001,3"], "audience": ["[]", "{}\n{}"]},
            5: {
                "box_domestic": ["Held,2001,4", "Early,1887,4"],
                "financials": ["Held,2001,-1,0", ",2001,-1,0"],
            },
            6: {"box_domestic": [",2002,5"], "financials": [",2002,-1,0"]},
        },
    )
    for _ in range(2):
        guarded.publish_guarded(deliveries.on(*map(day, range(2, 6))), path)
    assert_same_rows(
        guarded.read_held(spark, path),
        [
            (day(3), "missing feeds: financials"),
            (day(4), "faulty audience files: 1"),
            (day(5), "no film passes the quality rules"),
        ],
    )
    # Simulate the partial output of an interrupted write.
    partial_dir = tmp_path / "films" / f"delivery_date={day(6)}" / "year=1999"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("half a file")
    assert collect_rows(guarded.read_current(spark, path)) == [
        (day(2), *film("good", 2001, domestic_gross=1))
    ]

    guarded.publish_guarded(deliveries, path)
    assert collect_rows(guarded.read_current(spark, path)) == [
        (day(6), *film(None, 2002, domestic_gross=5))
    ]


def test_refresh_writes_only_changed_partitions(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    unchanged = [film(None, 2001, top_critic_score=float("nan"))] * 2
    old_rows = [
        *unchanged,
        film("twice", 2002),
        film("twice", 2002),
        film("once", 2002),
        film("gone", 2003),
        film("gone", 2005),
    ]
    new_rows = [
        *unchanged,
        film("twice", 2002),
        film("once", 2002),
        film("once", 2002),
        film("fresh", 2004),
    ]
    published.write_table(create_local_df(spark, old_rows, FILMS_SCHEMA), str(tmp_path))
    files_before = list_files_by_year(tmp_path)

    changes_df = publish.refresh_changed_years(
        create_local_df(spark, new_rows, FILMS_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        changes_df,
        [
            (2001, "kept", 2, 2),
            (2002, "rewritten", 3, 3),
            (2003, "removed", 1, 0),
            (2004, "added", 0, 1),
            (2005, "removed", 1, 0),
        ],
    )
    files_after = list_files_by_year(tmp_path)
    assert (
        sorted(files_after) == ["year=2001", "year=2002", "year=2004"]
        and files_after["year=2001"] == files_before["year=2001"]
    )
    assert_same_rows(published.read_table(spark, str(tmp_path)), new_rows)

    rerun_df = publish.refresh_changed_years(
        create_local_df(spark, new_rows, FILMS_SCHEMA), str(tmp_path)
    )
    assert {row.action for row in rerun_df.collect()} == {
        "kept"
    } and list_files_by_year(tmp_path) == files_after


def test_box_upsert_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        film("a", 2001, domestic_gross=9, international_gross=9),
        film("b", 2001),
        film("c", 2002, domestic_gross=1),
    ]
    published.write_table(
        create_local_df(spark, initial_rows, FILMS_SCHEMA), str(tmp_path)
    )
    files_before = list_files_by_year(tmp_path)
    updates = [
        (1, at(3), at(3), "domestic", "set", "A", "2001", 0),
        (2, at(2), at(9), "domestic", "set", "A", "2001", 5),
        (3, at(3), at(3), "international", "withdraw", "A", "2001", None),
        (4, at(3), at(3), "domestic", "withdraw", "Never Listed", "2003", None),
        (5, at(3), at(3), "international", "set", "New", "2004", 7),
    ]
    expected = [
        film("a", 2001, domestic_gross=0),
        *initial_rows[1:],
        film("new", 2004, international_gross=7),
    ]
    for _ in range(2):
        upserts.upsert_box_updates(table(spark, "box_updates", updates), str(tmp_path))
        assert_same_rows(published.read_table(spark, str(tmp_path)), expected)
    assert list_files_by_year(tmp_path)["year=2002"] == files_before["year=2002"]


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, monkeypatch, tmp_path
):
    path = tmp_path / "films"
    published.write_table(
        create_local_df(
            spark, [film("a", 2001), film("b", 2001, domestic_gross=1)], FILMS_SCHEMA
        ),
        str(path),
    )
    updates_df = table(
        spark, "box_updates", [(1, at(2), at(2), "domestic", "set", "a", "2001", 5)]
    )

    def delete_partition_and_fail(films_df, _):
        shutil.rmtree(path / "year=2001")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "replace_years", delete_partition_and_fail)
        upserts.upsert_box_updates(updates_df, str(path))
    upserts.upsert_box_updates(updates_df, str(path))
    expected = [film("a", 2001, domestic_gross=5), film("b", 2001, domestic_gross=1)]
    assert_same_rows(published.read_table(spark, str(path)), expected)
    assert spark.read.parquet(str(path)).count() == 2


def test_audience_upsert_ignores_missing_values_and_prefers_box_office_gross(
    spark, tmp_path
):
    initial_rows = [
        film("a", 2001, audience_avg_score=5.0, domestic_gross=9),
        film("b", 2001, domestic_gross=9),
    ]
    published.write_table(
        create_local_df(spark, initial_rows, FILMS_SCHEMA), str(tmp_path)
    )
    updates = [
        (1, at(2), at(2), "A", "2001", None, 10, 1),
        (2, at(3), at(3), "A", "2001", float("nan"), None, None),
        (3, at(3), at(3), "B", "2001", None, None, 2),
        (4, at(3), at(3), "New", "2002", None, None, None),
    ]
    box_domestic_df = table(
        spark, "box_domestic", [("a", "2001", 9), ("b", "2001", None)]
    )
    expected = [
        film(
            "a",
            2001,
            audience_avg_score=5.0,
            total_audience_ratings=10,
            domestic_gross=9,
        ),
        film("b", 2001, domestic_gross=2),
        film("new", 2002),
    ]
    for _ in range(2):
        upserts.upsert_audience_updates(
            table(spark, "audience_updates", updates), box_domestic_df, str(tmp_path)
        )
        assert_same_rows(published.read_table(spark, str(tmp_path)), expected)


def test_incremental_history_load_matches_sql_spec(spark, awkward_dir, tmp_path):
    deliveries = Deliveries.read(spark, awkward_dir)
    for days in ([2], [2], [3, 4], [4], [3, 5, 6], [8, 9], [2, 9]):
        history.load_history(deliveries.on(*map(day, days)), str(tmp_path))
    assert_matches_sql(
        history.read_history(spark, str(tmp_path)),
        sql_spec("film_versions"),
        awkward_dir,
    )


def test_jobs_reuse_existing_table_in_output_dir(spark, tmp_path):
    def write_inputs(name: str, **tables) -> str:
        return write_data_dir(tmp_path / name, tables)

    output_dir = str(tmp_path / "published")
    first_batch = write_inputs(
        "first",
        box_domestic=[("a", "2020", 1)],
        box_updates=[(1, at(2), at(2), "domestic", "set", "b", "2020", 2)],
    )
    second_batch = write_inputs(
        "later", box_updates=[(2, at(3), at(3), "international", "set", "a", "2020", 3)]
    )
    jobs.upsert_box_updates(spark, first_batch, output_dir)
    assert_same_rows(
        jobs.upsert_box_updates(spark, second_batch, output_dir),
        [
            film("a", 2020, domestic_gross=1, international_gross=3),
            film("b", 2020, domestic_gross=2),
        ],
    )
    # The second batch has no films or deliveries, which must not cause these jobs to truncate the table.
    jobs.write_partitioned(spark, first_batch, output_dir)
    assert jobs.refresh_changed_years(spark, second_batch, output_dir).isEmpty()
    for job in (jobs.daily_refresh, jobs.read_published_years):
        assert_same_rows(
            job(spark, second_batch, output_dir), [film("a", 2020, domestic_gross=1)]
        )


@pytest.mark.parametrize("faulty_year", [2001, 2002, 2003])
def test_read_table_detects_missing_column_in_one_partition(
    spark, tmp_path, faulty_year
):
    for year in (2001, 2002, 2003):
        films_df = create_local_df(spark, [film("a", year)], FILMS_SCHEMA).drop(
            "year", "domestic_gross" * (year == faulty_year)
        )
        films_df.write.parquet(str(tmp_path / f"year={year}"))
    with pytest.raises(ContractError, match="domestic_gross"):
        published.read_table(spark, str(tmp_path))
    assert (
        published.read_table(
            spark, str(tmp_path), {2001, 2002, 2003} - {faulty_year}
        ).count()
        == 2
    )


@pytest.mark.parametrize("faulty_file", range(3))
def test_read_table_validates_every_file_in_partition(spark, tmp_path, faulty_file):
    published.write_table(
        create_local_df(spark, [film("a", 2001)], FILMS_SCHEMA), str(tmp_path)
    )
    rows = pq.read_table(
        next(tmp_path.glob("year=2001/*.parquet")), partitioning=None
    ).replace_schema_metadata()
    for file_index in range(3):
        file_rows = rows.drop_columns(
            ["domestic_gross"] if file_index == faulty_file else []
        )
        pq.write_table(file_rows, tmp_path / "year=2001" / f"more-{file_index}.parquet")
    with pytest.raises(ContractError, match="domestic_gross"):
        published.read_table(spark, str(tmp_path))


def write_published_files(
    spark, path: Path, films: list[tuple], files: int
) -> pa.Table:
    published.write_table(create_local_df(spark, films, FILMS_SCHEMA), str(path))
    rows = pq.read_table(
        next(path.glob("year=2001/*.parquet")), partitioning=None
    ).replace_schema_metadata()
    for file_index in range(1, files):
        pq.write_table(rows, path / "year=2001" / f"more-{file_index}.parquet")
    return rows


def test_read_table_detects_type_mismatch_or_missing_column_in_one_file(
    spark, tmp_path
):
    rows = write_published_files(spark, tmp_path, [film("a", 2001)], files=20)
    invalid_tables = {
        "marketing_spend: INT": rows.drop_columns("marketing_spend").append_column(
            "marketing_spend", rows[1]
        ),
        "top_critic_score is missing": rows.drop_columns("top_critic_score"),
        "unified_title is missing": rows.drop_columns("unified_title"),
    }
    for message, invalid_table in invalid_tables.items():
        pq.write_table(invalid_table, tmp_path / "year=2001" / "more-7.parquet")
        with pytest.raises(ContractError, match=message):
            published.read_table(spark, str(tmp_path))


def test_stored_sentinel_value_is_not_reported_as_missing_column(spark, tmp_path):
    sentinels = spark.sql(
        "SELECT "
        + ", ".join(layouts.SENTINEL_VALUES[field.dataType] for field in FILMS_SCHEMA)
    ).first()
    films = [(sentinels[0], 2001, *sentinels[2:])]
    write_published_files(spark, tmp_path, films, files=2)
    assert_same_rows(published.read_table(spark, str(tmp_path)), films * 2)


def test_schema_validation_py4j_calls_do_not_grow_with_file_count(
    spark, monkeypatch, tmp_path
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    call_counts = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command[0]) or send(command, **kwargs),
    )
    for num_files in (4, 400):
        write_published_files(
            spark, tmp_path / str(num_files), [film("a", 2001)], num_files
        )
        calls.clear()
        published.read_table(spark, str(tmp_path / str(num_files)))
        call_counts.append(calls.count("c"))
    assert 0 < call_counts[1] <= call_counts[0]


def test_delivery_with_non_standard_json_fails_validation(spark):
    payloads = {
        2: "[{'title': 'A', 'year': 2001}]",
        3: '[{"title": "A", "year": 2001, "audience_avg": NaN}]',
    }
    deliveries = make_deliveries(
        spark,
        {day_num: {"audience": [payload]} for day_num, payload in payloads.items()},
    )
    assert set(guarded.validate_deliveries(deliveries).values()) == {
        "faulty audience files: 1"
    }


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    initial_rows = [
        film("a", 2001, top_critic_score=float("nan")),
        film("b", 2002),
        film("c", 2003, domestic_gross=1),
    ]
    published.write_table(
        create_local_df(spark, initial_rows, FILMS_SCHEMA), str(tmp_path)
    )
    updates = [
        (n, at(2), at(2), "domestic", "set", title, str(2001 + n), 1)
        for n, title in enumerate("abc")
    ]
    newer_updates = [*updates, (9, at(3), at(3), "domestic", "set", "b", "2002", 2)]
    for batch, rewritten in (
        (updates, {"year=2001", "year=2002"}),
        (updates, set()),
        (newer_updates, {"year=2002"}),
    ):
        files_before = list_files_by_year(tmp_path)
        upserts.upsert_box_updates(table(spark, "box_updates", batch), str(tmp_path))
        assert {
            year
            for year, files in list_files_by_year(tmp_path).items()
            if files != files_before[year]
        } == rewritten


@pytest.mark.parametrize("order", [([2, 5, 6], [3], [9]), ([3, 9], [6], [2, 5])])
def test_history_handles_late_arriving_deliveries(spark, awkward_dir, tmp_path, order):
    deliveries = Deliveries.read(spark, awkward_dir)
    for days in order:
        history.load_history(deliveries.on(*map(day, days)), str(tmp_path))
    assert_matches_sql(
        history.read_history(spark, str(tmp_path)),
        sql_spec("film_versions"),
        awkward_dir,
    )


def test_film_ids_are_stable_across_reruns_interruptions_and_late_deliveries(
    spark, tmp_path
):
    days = {
        2: ["B,2001,1", "A,2002,1", "!,2001,1"],
        3: ["Late,1990,1"],
        4: ["C,1999,1"],
        5: ["b!,2001,2", "D,1950,1"],
    }
    deliveries = make_deliveries(
        spark, {n: {"box_domestic": lines} for n, lines in days.items()}
    )
    path = str(tmp_path)
    for day_num in (2, 2, 4, 5):
        registry.register_films(deliveries.on(day(day_num)), path)
    # Simulate a run interrupted before committing its delivery dates.
    (tmp_path / "load=3" / "dates" / "_SUCCESS").unlink()
    assert registry.read_registry(spark, path).count() == 4
    registry.register_films(deliveries.on(day(5)), path)
    registry.register_films(deliveries, path)
    films = [
        ("", 2001, 2),
        ("b", 2001, 2),
        ("a", 2002, 2),
        ("c", 1999, 4),
        ("d", 1950, 5),
        ("late", 1990, 3),
    ]
    expected = [
        (film_id, title, year, day(first_seen))
        for film_id, (title, year, first_seen) in enumerate(films, 1)
    ]
    assert_same_rows(registry.read_registry(spark, path), expected)

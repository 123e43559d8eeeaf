"""End-to-end tests from provider file ingestion to the published table."""

import datetime
import json
import math
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmerge import cli
from reelmerge.plans import guarded
from reelmerge.plans.publish import refresh_from_files
from reelmerge.plans.unify import conform, merge_feeds
from reelmerge.quality.files import audit_audience_files, malformed_lines
from reelmerge.schemas import (
    AUDIENCE,
    BOX_DOMESTIC,
    BOX_OFFICE_FEEDS,
    CRITICS,
    FILMS_SCHEMA,
)
from reelmerge.sources import published
from reelmerge.sources.deliveries import (
    Deliveries,
    parse_audience_files,
    parse_csv_feed,
)
from reelmerge.sources.files import (
    MissingFeedError,
    read_provider_files,
    scan_csv,
    scan_json,
)
from reelmerge.sources.landing import land_delivery
from reelmerge.sources.tables import read_table
from reelmerge.streaming.jobs import stream_ingest_audience_files
from tests.support import assert_same_rows, at, run_and_get_plan, collect_rows, table

# Three well-known films as each provider lists them. The two domestic grosses differ for the first.
TITLES = [("Inception", 2010), ("The Dark Knight", 2008), ("Parasite", 2019)]
CSV_VALUES = {
    "critics.csv": [(87, 8.2, 200), (94, 8.8, 250), (96, 9.0, 180)],
    "box_domestic.csv": [(292_000_000,), (535_000_000,), (53_000_000,)],
    "box_international.csv": [(535_000_000,), (469_000_000,), (205_000_000,)],
    "financials.csv": [
        (160_000_000, 100_000_000),
        (185_000_000, 120_000_000),
        (11_400_000, 8_000_000),
    ],
}
AUDIENCE_VALUES = [
    (9.1, 1_500_000, 292_576_195),
    (9.0, 2_500_000, 535_000_000),
    (8.6, 800_000, 53_000_000),
]
UNIFIED = [
    (
        "inception",
        2010,
        87,
        8.2,
        200,
        9.1,
        1_500_000,
        292_000_000,
        535_000_000,
        160_000_000,
        100_000_000,
    ),
    (
        "the dark knight",
        2008,
        94,
        8.8,
        250,
        9.0,
        2_500_000,
        535_000_000,
        469_000_000,
        185_000_000,
        120_000_000,
    ),
    (
        "parasite",
        2019,
        96,
        9.0,
        180,
        8.6,
        800_000,
        53_000_000,
        205_000_000,
        11_400_000,
        8_000_000,
    ),
]


def write_input_files(input_dir: Path, films: int = 3, without: str = "") -> str:
    (input_dir / "audience").mkdir(parents=True)
    for name, values in CSV_VALUES.items():
        if name != without:
            lines = [
                ",".join(map(str, title + row))
                for title, row in zip(TITLES[:films], values)
            ]
            (input_dir / name).write_text("\n".join(["any,header,will,do", *lines]))
    records = [
        dict(zip(AUDIENCE.schema.names, title + row))
        for title, row in zip(TITLES[:films], AUDIENCE_VALUES)
    ]
    (input_dir / AUDIENCE.path).write_text(json.dumps(records, indent=2))
    return str(input_dir)


def test_each_provider_conforms_independently(spark, tmp_path):
    feeds = read_provider_files(spark, write_input_files(tmp_path))
    assert_same_rows(conform(feeds["critics"], CRITICS), [row[:5] for row in UNIFIED])
    assert_same_rows(
        conform(feeds["audience"], AUDIENCE),
        [row[:2] + values for row, values in zip(UNIFIED, AUDIENCE_VALUES)],
    )
    assert_same_rows(
        merge_feeds({name: feeds[name] for name in BOX_OFFICE_FEEDS}),
        [row[:2] + row[7:] for row in UNIFIED],
    )


def test_refresh_partitions_by_year_and_overwrites_all_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output = tmp_path / "out"
    refresh_from_files(spark, write_input_files(tmp_path / "three"), str(output))
    published_df = published.read_table(spark, str(output))
    assert published_df.schema == FILMS_SCHEMA
    assert_same_rows(published_df, UNIFIED)
    assert sorted(file.parent.name for file in output.rglob("*.parquet")) == [
        "year=2008",
        "year=2010",
        "year=2019",
    ]

    refresh_from_files(spark, write_input_files(tmp_path / "one", films=1), str(output))
    assert_same_rows(published.read_table(spark, str(output)), UNIFIED[:1])
    refresh_from_files(
        spark, write_input_files(tmp_path / "none", films=0), str(output)
    )
    assert collect_rows(published.read_table(spark, str(output))) == []


def test_failed_refresh_leaves_table_unchanged(spark, tmp_path):
    output = str(tmp_path / "out")
    refresh_from_files(spark, write_input_files(tmp_path / "good"), output)
    with pytest.raises(MissingFeedError, match="lacks financials"):
        refresh_from_files(
            spark,
            write_input_files(tmp_path / "short", without="financials.csv"),
            output,
        )

    malformed_dir = write_input_files(tmp_path / "broken")
    (Path(malformed_dir) / AUDIENCE.path).write_text('[{"title": "Cut off on purp')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        refresh_from_files(spark, malformed_dir, output, mode="FAILFAST")
    assert_same_rows(published.read_table(spark, output), UNIFIED)


def test_refresh_refuses_to_overwrite_input(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "data")
    for output in (input_dir, f"file:{tmp_path}/", f"{input_dir}/audience"):
        with pytest.raises(ValueError, match="would be replaced"):
            refresh_from_files(spark, input_dir, output)


def test_csv_is_read_permissively_by_position(spark, tmp_path):
    lines = [
        "gross,year,title",
        "a,2001,5",
        "short,2001",
        "long,2001,6,7",
        "",
        '"b, \\"c\\"",,1.5',
        "padded, 2001 , 8",
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    assert_same_rows(
        scan_csv(spark, str(tmp_path), BOX_DOMESTIC.schema),
        [
            ("a", "2001", 5),
            ("short", "2001", None),
            ("long", "2001", 6),
            ('b, "c"', None, None),
            ("padded", " 2001 ", None),
        ],
    )


def test_json_is_read_permissively_by_field_name(spark, tmp_path):
    (tmp_path / "array.json").write_text(
        '[\n{"year": 2001, "title": "a", "spare": 1},\n{"Title": "b", "audience_count": "3"}]'
    )
    (tmp_path / "lines.json").write_text('{"title": "first"}\n{"title": "lost"}')
    (tmp_path / "cut.json").write_text('[{"title": "lost"}, {"ti')
    actual = scan_json(spark, str(tmp_path), AUDIENCE.schema).select(
        "title", "year", "audience_count"
    )
    assert_same_rows(
        actual,
        [
            ("a", "2001", None),
            (None, None, None),
            ("first", None, None),
            (None, None, None),
        ],
    )


def test_cli_refresh(spark, tmp_path):
    cli.run(
        spark,
        cli.parse_args(
            [
                "refresh",
                "--input",
                write_input_files(tmp_path / "data"),
                "--output",
                str(tmp_path / "out"),
            ]
        ),
    )
    assert_same_rows(published.read_table(spark, str(tmp_path / "out")), UNIFIED)
    with pytest.raises(SystemExit):
        cli.parse_args(["refresh", "--input", "data"])


def test_cli_run_job(spark, awkward_dir, tmp_path):
    args = cli.parse_args(
        [
            "run",
            "reconcile_row_counts",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    cli.run(spark, args)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        cli.run(spark, args)


def test_landing_preserves_line_numbers_across_input_splits(spark, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    source_dir = tmp_path / "day one"
    (source_dir / "critics.csv").mkdir(parents=True)
    files = {
        "critics.csv/a b%.csv": [f"a{i}" * (i % 7) for i in range(500)],
        "critics.csv/b.csv": ["b", "\N{SNOWMAN}" * 2000, "last"],
        "financials.csv": ["header only"],
    }
    for name, lines in files.items():
        (source_dir / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    for _ in range(2):
        land_delivery(
            spark, str(source_dir), datetime.date(2026, 3, 2), str(tmp_path / "data")
        )

    lines_by_file = {}
    for file_id, line_no, date, feed, line in sorted(
        collect_rows(read_table(spark, str(tmp_path / "data"), "csv_lines"))
    ):
        lines_by_file.setdefault((file_id, feed), []).append(line)
        assert (line_no, date) == (
            len(lines_by_file[file_id, feed]),
            datetime.date(2026, 3, 2),
        )
    assert sorted(lines_by_file.values()) == sorted(files.values())
    assert sorted(feed for _, feed in lines_by_file) == [
        "critics",
        "critics",
        "financials",
    ]
    assert read_table(spark, str(tmp_path / "data"), "audience_files").isEmpty()
    with pytest.raises(FileNotFoundError):
        land_delivery(
            spark,
            str(tmp_path / "nowhere"),
            datetime.date(2026, 3, 2),
            str(tmp_path / "data"),
        )


def test_landing_py4j_calls_do_not_grow_with_audience_file_count(
    spark, monkeypatch, tmp_path
):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def counting_send(command: str, *args, **kwargs):
        # Skip Py4J memory commands ("m"): they only release objects and depend on Python GC timing.
        call_counts[-1] += not command.startswith("m")
        return original_send(command, *args, **kwargs)

    for n_files in (3, 300):
        source_dir = tmp_path / f"{n_files}, a%" / AUDIENCE.path
        data_dir = str(tmp_path / f"data-{n_files}")
        source_dir.mkdir(parents=True)
        bodies = [f'[{{"title": "{n}"}}]' if n % 3 else "" for n in range(n_files)]
        for n, body in enumerate(bodies):
            (source_dir / f"part {n}.json").write_text(body)
        call_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", counting_send)
            land_delivery(
                spark, str(source_dir.parents[1]), datetime.date(2026, 3, 2), data_dir
            )
        assert_same_rows(
            read_table(spark, data_dir, "audience_files").select("body"), zip(bodies)
        )
    assert 0 < call_counts[1] <= call_counts[0]


def test_daily_guarded_publish_blocks_invalid_deliveries(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    publish_dir = str(tmp_path / "published")
    input_dirs = {
        "2026-03-02": write_input_files(tmp_path / "first day", films=2),
        "2026-03-03": write_input_files(
            tmp_path / "no budgets", without="financials.csv"
        ),
        "2026-03-04": write_input_files(tmp_path / "empty audience"),
        "2026-03-05": write_input_files(tmp_path / "all well"),
    }
    (tmp_path / "empty audience" / AUDIENCE.path).write_text("")
    for (date, input_dir), n_films in zip(input_dirs.items(), (2, 2, 2, 3)):
        cli.run(
            spark,
            cli.parse_args(
                ["land", "--input", input_dir, "--date", date, "--data", data_dir]
            ),
        )
        cli.run(
            spark,
            cli.parse_args(
                ["run", "guarded_publish", "--data", data_dir, "--folder", publish_dir]
            ),
        )
        assert_same_rows(
            guarded.read_current(spark, f"{publish_dir}/guarded").drop("delivery_date"),
            UNIFIED[:n_films],
        )
    assert_same_rows(
        guarded.read_held(spark, f"{publish_dir}/guarded"),
        [
            (datetime.date(2026, 3, 3), "missing feeds: financials"),
            (datetime.date(2026, 3, 4), "faulty audience files: 1"),
        ],
    )


def test_publish_rejects_incomplete_delivery(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")

    def publish(date: str, output_dir: str = output) -> None:
        cli.run(
            spark,
            cli.parse_args(
                ["publish", "--data", data_dir, "--date", date, "--output", output_dir]
            ),
        )

    land_delivery(
        spark,
        write_input_files(tmp_path / "whole"),
        datetime.date(2026, 3, 2),
        data_dir,
    )
    land_delivery(
        spark,
        write_input_files(tmp_path / "part", 1, "critics.csv"),
        datetime.date(2026, 3, 3),
        data_dir,
    )
    publish("2026-03-02")
    with pytest.raises(MissingFeedError, match="critics"):
        publish("2026-03-03")
    with pytest.raises(ValueError, match="inside the output"):
        publish("2026-03-02", output_dir=str(tmp_path))
    assert_same_rows(published.read_table(spark, output), UNIFIED)


def test_delivery_without_csv_files_keeps_other_deliveries_readable(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    (tmp_path / "nothing").mkdir()
    land_delivery(
        spark,
        write_input_files(tmp_path / "whole"),
        datetime.date(2026, 3, 2),
        data_dir,
    )
    land_delivery(spark, str(tmp_path / "nothing"), datetime.date(2026, 3, 3), data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    assert deliveries.complete_dates() == [datetime.date(2026, 3, 2)]
    plan = run_and_get_plan(deliveries.on(datetime.date(2026, 3, 2)).feeds()["critics"])
    assert re.search(r"PartitionFilters: \[[^]]*feed", plan)


def test_landed_audience_files_are_streamed_exactly_once(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    stream_dir = str(tmp_path / "stream")
    for day, n_films in ((2, 1), (3, 3)):
        land_delivery(
            spark,
            write_input_files(tmp_path / f"day {day}", n_films),
            datetime.date(2026, 3, day),
            data_dir,
        )
        records = stream_ingest_audience_files(spark, data_dir, stream_dir)
    expected = [(2, "inception"), *[(3, film[0]) for film in UNIFIED]]
    assert_same_rows(records.select(F.day("delivery_date"), "unified_title"), expected)


def test_cli_ingestion_timestamp_defaults_to_now_unless_given(
    spark, awkward_dir, tmp_path
):
    def run_stamp_ingestion(name: str, *options: str) -> datetime.datetime:
        output = str(tmp_path / name)
        cli.run(
            spark,
            cli.parse_args(
                [
                    "run",
                    "stamp_ingestion",
                    "--data",
                    awkward_dir,
                    "--output",
                    output,
                    *options,
                ]
            ),
        )
        return collect_rows(
            spark.read.parquet(output).select("ingestion_timestamp").distinct()
        )[0][0]

    assert (
        datetime.datetime.now(datetime.timezone.utc)
        <= run_stamp_ingestion("now")
        <= datetime.datetime.now(datetime.timezone.utc)
    )
    assert run_stamp_ingestion("given", "--at", "2026-03-09T12:00+02:00") == at(9, 10)


def test_cli_reads_requested_year_range(spark, awkward_dir, tmp_path):
    options = ["--first", "2001", "--last", "2001", "--output", str(tmp_path / "out")]
    cli.run(
        spark,
        cli.parse_args(
            ["run", "read_published_years", "--data", awkward_dir, *options]
        ),
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")).select("year").distinct()
    ) == [(2001,)]


def test_line_with_excessive_field_count_is_loaded_and_quarantined(spark):
    texts = [
        '"Ring, \\"The\\"",2001,80,7.5,9' + "," * 300_000,
        '"' + "," * 30_000 + '",2002,70,6.5,8',
    ]
    lines_df = table(
        spark,
        "csv_lines",
        [(1, n, at(2).date(), "critics", text) for n, text in enumerate(texts, 2)],
    )
    assert_same_rows(
        parse_csv_feed(lines_df, CRITICS).drop("delivery_date"),
        [
            ('Ring, "The"', "2001", "80", "7.5", "9"),
            ("," * 30_000, "2002", "70", "6.5", "8"),
        ],
    )
    malformed_df = malformed_lines(lines_df).select("line_no", "field_count", "reason")
    assert_same_rows(malformed_df, [(2, 300_005, "too_many_fields")])


def test_non_standard_json_is_rejected(spark):
    bodies = [
        "[{'title': 'A', 'year': 2001}]",
        '[{"title": "B", "year": 2001, "audience_avg": NaN}]',
        '[{"title": "C", "spare": -Infinity}]',
        '[{"title": true, "year": [2001], "audience_avg": "+INF"}, {"title": "NaN", "audience_avg": "8.5"}]',
    ]
    files_df = table(
        spark,
        "audience_files",
        [(file_id, at(2).date(), body) for file_id, body in enumerate(bodies)],
    )
    assert_same_rows(
        audit_audience_files(files_df).select("file_id", "status"),
        enumerate(["unreadable"] * 3 + ["ok"]),
    )
    assert_same_rows(
        parse_audience_files(files_df).select(
            "file_id", "title", "year", "audience_avg"
        ),
        [(file_id, None, None, None) for file_id in range(3)]
        + [(3, "true", "[2001]", math.inf), (3, "NaN", None, None)],
    )

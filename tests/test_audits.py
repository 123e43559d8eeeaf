"""Tests for the data quality audits and delivery diff, using small tables and hand-computed results."""

import datetime
import math

from reelmerge.plans.jobs import delivery_diff
from reelmerge.quality import jobs
from tests.support import make_delivery_rows, make_feed_rows

INT64_MAX = 2**63 - 1


def day(day_of_month: int) -> datetime.date:
    return datetime.date(2026, 3, day_of_month)


def test_title_lookup(check):
    feeds = {
        "critics": [("Go !",), (None,), ("!!!",)],
        "financials": [("Go !",), ("\tNight-Owl  É ",)],
    }
    check(
        jobs.normalize_title,
        feeds,
        [("Go !", "go ", 2), ("!!!", "", 1), ("\tNight-Owl  É ", "nightowl é", 1)],
    )


def test_year_formats(check):
    years = ["FY1888", "FY1888", "1887", "16/07/2010", "2147483648", None]
    expected = [
        ("FY1888", 1888, True, 2),
        ("1887", 1887, False, 1),
        ("16/07/2010", 16, False, 1),
    ]
    expected.append(("2147483648", None, False, 1))
    check(
        jobs.extract_year,
        {"audience": [("a", year) for year in years]},
        [("audience", *row) for row in expected],
    )


def test_critic_casts(check):
    raw = [("a", "1", " -87.9", "8,2", None), ("b", "2", "1e2", "1e2", "")]
    check(
        jobs.lenient_cast,
        {"critics": raw},
        [(*raw[0], -87, None, None, 1), (*raw[1], None, 100.0, None, 2)],
    )


def test_malformed_lines(check):
    lines = [
        "bad,header",
        '"a, b",2001,-5',
        "a,2001",
        "a,2001,5,",
        "a,2001, 5",
        f"a,2001,{INT64_MAX + 1}",
        "a,2001,",
        " ",
    ]
    rows = [
        (1, line_no, day(2), "box_domestic", line)
        for line_no, line in enumerate(lines, 1)
    ]
    errors = {
        3: (2, "too_few_fields"),
        4: (4, "too_many_fields"),
        5: (3, "bad_number"),
        6: (3, "bad_number"),
    }
    tables = {"csv_lines": [*rows, (2, 2, day(2), "posters", "x")]}
    check(
        jobs.quarantine_malformed_lines,
        tables,
        [(*rows[line_no - 1], *error) for line_no, error in errors.items()],
    )


def test_audience_file_audit(check):
    film = '{"title": "a", "year": 1888}'
    cases = [
        (" \n", "empty", 0, 0),
        ("[]", "ok", 0, 0),
        (
            f'[{film}, {film}, {{"title": "b", "year": 1887}}, {{"Title": "c", "year": 2001}}]',
            "ok",
            4,
            2,
        ),
        (f"{film}\n{film}", "extra_content", 1, 1),
        (f"[{film}", "unreadable", 0, 0),
        (f"[{film}, 3]", "unreadable", 0, 0),
    ]
    files = [(file_id, day(2), case[0]) for file_id, case in enumerate(cases)]
    expected = [(file_id, day(2), *case[1:]) for file_id, case in enumerate(cases)]
    check(jobs.audit_audience_files, {"audience_files": files}, expected)


def test_header_drift(check):
    declared = "title,year,budget,marketing"
    headers = [
        (2, declared),
        (2, declared),
        (4, declared),
        (4, declared.title()),
        (5, "x"),
        (6, declared),
    ]
    lines = [
        (file_id, 1, day(date), "financials", header)
        for file_id, (date, header) in enumerate(headers)
    ]
    expected = [
        (2, declared, 2, True, False),
        (4, declared, 1, True, False),
        (4, declared.title(), 1, False, True),
    ]
    expected += [(5, "x", 1, False, True), (6, declared, 1, True, True)]
    expected_rows = [("financials", day(date), *rest) for date, *rest in expected]
    check(jobs.header_drift_report, {"csv_lines": lines}, expected_rows)


def test_value_drift(check):
    deliveries = {
        2: {
            "financials": ["a,1,1,5", "a,1,2,5", "a,1,3,", "a,1,4,"],
            "box_domestic": [f"a,1,{INT64_MAX}"],
        },
        3: {"financials": None, "box_domestic": [f"a,1,{INT64_MAX - 1}"]},
        4: {"financials": [",,4,", ",,3,"], "box_domestic": None},
    }
    tables = {
        "csv_lines": [
            line
            for line in make_delivery_rows(deliveries)["csv_lines"]
            if line[3] in deliveries[2]
        ]
    }
    expected = [
        (day(4), day(2), "production_budget", 2, 4, 0.5),
        (day(4), day(2), "marketing_spend", 0, 2, None),
    ]
    check(
        jobs.delivery_value_drift,
        tables,
        [*expected, (day(3), day(2), "domestic_gross_p3", 1, 1, 1.0)],
    )


def test_column_profile(check):
    scores = [0.0, -0.0, math.nan, math.nan, math.nan, None]
    audience = [
        (title, None, score, 7, None)
        for title, score in zip(["", "a", "A", "a", "éé", None], scores)
    ]

    def profile_audience_feed(spark, data_dir):
        return (
            jobs.profile_feed_columns(spark, data_dir)
            .filter("feed = 'audience'")
            .drop("feed")
        )

    expected = [
        ("title", 6, 1, 4, 2, 2),
        ("audience_avg", 6, 1, 2, 3, None),
        ("audience_count", 6, 0, 1, 6, None),
    ]
    expected += [(name, 6, 6, 0, 0, None) for name in ("year", "domestic_gross")]
    check(profile_audience_feed, {"audience": audience}, expected)


def test_range_violations(check):
    feeds = make_feed_rows(
        ("on the bounds", 2001, dict(pct=100, score=0.0, ratings=0, home=0)),
        ("- -", 2001, dict(pct=-1, score=math.nan, home=-1, abroad=-1)),
        (None, 2001, dict(ratings=-1)),
        ("rejected", 2002, dict(budget=-1, marketing=-1)),
    )
    violations = dict(
        title_missing=2,
        critic_pct_range=1,
        audience_score_range=1,
        negative_count=1,
        negative_money=1,
    )
    check(
        jobs.value_range_violations,
        feeds,
        [(2001, rule, count, 3) for rule, count in violations.items()],
    )


def test_row_count_reconciliation(check):
    feeds = {
        "box_domestic": [
            ("a", "2001", 1),
            ("A", "2001", 2),
            (None, "2001", 3),
            ("b", "1887", 4),
            ("c", None, 5),
        ],
        "financials": [("a", "2001", -1, 0), ("a", "2001", 0, 0), ("b", "1887", -1, 0)],
    }
    expected = [
        ("box_domestic", 5, 2, 2),
        ("financials", 3, 2, 0),
        ("merged", 7, 2, 2),
        ("rejected_year", 2, 1, 1),
    ]
    expected += [("rejected_budget", 2, 1, 0), ("published", 3, 1, 1)]
    expected += [
        (name, 0, 0, 0) for name in ("critics", "audience", "box_international")
    ]
    check(jobs.reconcile_row_counts, feeds, expected)


def test_duplicate_keys(check):
    feeds = {
        "critics": [
            ("a", "16", "87", "NaN", None),
            ("A", "16", "87.9", "NaN", "x"),
            ("a", "2001", "1", None, None),
        ],
        "financials": [("!", "2001", 1, None)] * 2
        + [("!", "(2001)", 1, 0)]
        + [(None, "2001", 1, 1)] * 2,
    }
    check(
        jobs.duplicate_feed_keys,
        feeds,
        [("critics", "a", 16, 2, 2, 1), ("financials", "", 2001, 3, 1, 2)],
    )


def test_fanout_forecast(check):
    feeds = {
        "critics": [("a", "1"), ("c", None)] * 2 + [("b", "1")],
        "financials": [("A", "1")] * 3 + [("b", "1")],
    }
    check(jobs.merge_fanout_forecast, feeds, [("a", 1, 2, 0, 0, 0, 3, 6)])


def test_provider_coverage(check):
    feeds = {
        "critics": [(title, "1888") for title in "aabcd"] + [("e", "1887")],
        "financials": [("a", "1888", -1)],
    }
    expected = [
        (1888, True, False, False, False, True, 1, 0.25),
        (1888, True, False, False, False, False, 3, 0.75),
    ]
    check(jobs.provider_coverage, feeds, expected)


def test_unmatched_keys(check):
    feeds = {
        "critics": [
            ("a", "2001"),
            ("A", "2001"),
            ("b", "2001"),
            ("b", "2002"),
            ("shared", "2001"),
        ],
        "audience": [("a", "1888"), ("b", "1887"), ("Shared", "2001"), (None, "2001")],
    }
    expected = [
        ("a", 2001, "critics", 2, "A", True),
        ("a", 1888, "audience", 1, "a", True),
    ]
    check(
        jobs.unmatched_feed_keys,
        feeds,
        expected + [("b", year, "critics", 1, "b", False) for year in (2001, 2002)],
    )


def test_gross_conflicts(check):
    grosses = [
        ("one percent", 100, 101),
        ("over", 100, 98),
        ("over", 7, None),
        ("zero", 0, 1),
        ("apart", -INT64_MAX, INT64_MAX),
    ]
    feeds = {
        "box_domestic": [
            (title, "2001", box_office_gross) for title, box_office_gross, _ in grosses
        ],
        "audience": [
            (title, "2001", None, None, audience_gross)
            for title, _, audience_gross in grosses
        ],
    }
    expected = [("over", 2001, 100, 98, -2, -0.02), ("zero", 2001, 0, 1, 1, None)]
    check(
        jobs.domestic_gross_conflicts,
        feeds,
        [*expected, ("apart", 2001, -INT64_MAX, INT64_MAX, 2 * INT64_MAX, 2.0)],
    )


def test_unit_error_outliers(check):
    amounts = [-5, 0, 9, 10, 1_000, 2_000, 100_000, 100_001]
    feeds = make_feed_rows(
        *[(f"film {i}", 2001, dict(home=amount)) for i, amount in enumerate(amounts)]
    )
    expected = [("film 2", 2001, "domestic_gross", 9, 1_000, "low")]
    check(
        jobs.unit_error_outliers,
        feeds,
        [*expected, ("film 7", 2001, "domestic_gross", 100_001, 1_000, "high")],
    )


def test_delivery_diff(check):
    deliveries = {
        2: {
            "box_domestic": ["Same,2001,1", "Gone,2001,1", "Moved,2001,1"],
            "financials": ["Moved,2001,5,"],
        },
        3: {"box_domestic": ["Never Published,2001,1"], "critics": None},
        4: {
            "box_domestic": [
                "SAME!,2001,1",
                "Same,2001,1",
                "Moved,2001,2",
                "New,2001,",
            ],
            "financials": ["Moved,2001,5,0"],
        },
    }
    changes = [("gone", "removed", None), ("new", "added", None)]
    changes.append(("moved", "changed", "domestic_gross,marketing_spend"))
    check(
        delivery_diff,
        make_delivery_rows(deliveries),
        [(day(4), day(2), title, 2001, *rest) for title, *rest in changes],
    )

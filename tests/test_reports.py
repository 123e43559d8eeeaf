"""Test the reports on small tables against hand-computed results."""

import datetime

from reelmerge.reports import jobs
from tests.support import at, make_feed_rows

INT64_MAX = 2**63 - 1


def date(day: int) -> datetime.date:
    return datetime.date(2026, 3, day)


def make_box_update(
    update_id: int,
    sent_at,
    gross: int | None,
    title: str = "a",
    market: str = "domestic",
) -> tuple:
    return (
        update_id,
        sent_at,
        at(28),
        market,
        "withdraw" if gross is None else "set",
        title,
        "2001",
        gross,
    )


def test_yearly_summary(check):
    films = make_feed_rows(
        ("a", 2001, dict(home=INT64_MAX, pct=100, score=10.0, ratings=1, budget=0)),
        ("b", 2001, dict(home=INT64_MAX, abroad=-5, pct=101, score=2.0, ratings=3)),
        ("c", 2001, dict(pct=0, score=9.0, ratings=0)),
        ("a", 2002, dict(home=0, score=10.5, ratings=7)),
        ("a", 2003, dict(home=8)),
        ("a", 2005, dict(home=9)),
    )
    later_years = [
        (year, 1, domestic_gross, *[None] * 5)
        for year, domestic_gross in ((2003, 8), (2005, 9))
    ]
    expected = [
        (2001, 3, 2 * INT64_MAX, -5, 0, 50.0, 4.0, None),
        (2002, 1, 0, None, None, None, None, -1.0),
        *later_years,
    ]
    check(jobs.yearly_box_office_summary, films, expected)


def test_profitability(check):
    films = make_feed_rows(
        ("a", 2001, dict(home=30, budget=10)),
        ("b", 2001, dict(home=20, abroad=20, budget=10, marketing=10)),
        ("c", 2001, dict(abroad=5, budget=10, marketing=-10)),
        ("no budget", 2001, dict(home=99, budget=0)),
        ("no takings", 2001, dict(budget=10)),
        ("a", 2002, dict(home=0, budget=4)),
    )
    expected = [
        ("a", 2001, 30, 10, 20, 2.0, 1),
        ("b", 2001, 40, 20, 20, 1.0, 1),
        ("c", 2001, 5, 0, 5, None, 3),
    ]
    check(jobs.film_profitability, films, [*expected, ("a", 2002, 0, 4, -4, -1.0, 1)])


def test_top_grossing(check):
    films = make_feed_rows(
        *[(title, 2001, dict(home=5)) for title in "éjihgfedcba"],
        ("z", 2001, dict(home=-5, abroad=50)),
        ("zero", 2002, dict(home=0)),
    )
    tied_rows = [
        (2001, position, title, 5, None, 5, 0.05)
        for position, title in enumerate("abcdefghi", 2)
    ]
    check(
        jobs.top_grossing_per_year,
        films,
        [(2001, 1, "z", -5, 50, 45, 0.45), *tied_rows],
    )


def test_budget_rollup(check):
    million = 1_000_000
    films = make_feed_rows(
        ("a", 1999, dict(budget=million - 1, home=million - 1)),
        ("b", 2000, dict(budget=million, home=million - 1)),
        ("c", 2009, dict(budget=20 * million)),
        ("d", 2000, dict(budget=100 * million)),
        ("e", 2000, dict(budget=0, home=1)),
    )
    rows_2000s = [
        ("mid", 1, million - 1, million, 0),
        ("high", 1, None, 20 * million, 0),
        ("top", 1, None, 100 * million, 0),
        ("unknown", 1, 1, 0, 0),
    ]
    low_band_totals = (1, million - 1, million - 1, 1)
    expected = [
        *[(decade, *row) for row in rows_2000s for decade in ("2000", "all")],
        *[
            (decade, band, *low_band_totals)
            for decade, band in (("1990", "low"), ("1990", "all"), ("all", "low"))
        ],
        ("2000", "all", 4, million, 121 * million, 0),
        ("all", "all", 5, 2 * million - 1, 122 * million - 1, 1),
    ]
    check(jobs.decade_budget_rollup, films, expected)


def test_concentration(check):
    films = make_feed_rows(
        *[(f"small {i}", 2001, dict(home=1)) for i in range(10)],
        ("hit", 2001, dict(home=10)),
        ("nothing", 2001, dict(home=0)),
        ("alone", 2002, dict(abroad=7)),
    )
    # Gini inputs: 11 films gross 20 in total, and ten pairs differ by 9. The top decile contains two films.
    check(
        jobs.gross_concentration_by_year,
        films,
        [(2001, 11, 20, 0.409090909, 0.55, 1), (2002, 1, 7, 0.0, 1.0, 1)],
    )


def test_remakes(check):
    films = make_feed_rows(
        ("a", 1990, dict(home=1, pct=80)),
        ("a", 1991, dict(pct=70)),
        ("a", 1992, dict(abroad=3, pct=50)),
        ("a", 2010, dict(home=4)),
        ("a", 2011, dict(pct=60)),
        ("!!", 1950, dict(home=1)),
        ("??", 1960, dict(home=1)),
    )
    expected = [
        ("a", 1992, 1990, 3, 1, -30),
        ("a", 2010, 1992, 4, 3, None),
        ("a", 2011, 1992, None, 3, 10),
    ]
    check(jobs.remade_titles, films, expected)


def test_audience_gap(check):
    films = make_feed_rows(
        ("a", 2001, dict(pct=100, score=8.25)),
        ("b", 2001, dict(pct=0, score=1.7)),
        ("c", 2001, dict(pct=97, score=10.0)),
        ("d", 2001, dict(pct=101, score=5.0)),
        ("e", 2001, dict(pct=50)),
    )
    expected = [
        ("a", 2001, 100, 83, -17, 1.0, 1),
        ("b", 2001, 0, 17, 17, 1.0, 1),
        ("c", 2001, 97, 100, 3, 1.0, 3),
    ]
    check(jobs.critic_audience_gap, films, expected)


def test_weighted_ranking(check):
    films = make_feed_rows(
        ("few fans", 2001, dict(score=10.0, ratings=250)),
        ("b", 2001, dict(score=9.0, ratings=3_000)),
        ("a", 2002, dict(score=9.0, ratings=3_000)),
        ("flop", 2001, dict(score=0.0, ratings=1_000)),
        ("unrated", 2001, dict(score=10.0, ratings=0)),
    )
    # The mean score is 7.
    expected = [
        (1, "a", 2002, 9.0, 3_000, 8.5),
        (2, "b", 2001, 9.0, 3_000, 8.5),
        (3, "few fans", 2001, 10.0, 250, 7.6),
    ]
    check(
        jobs.weighted_audience_ranking,
        films,
        [*expected, (4, "flop", 2001, 0.0, 1_000, 3.5)],
    )


def test_correlation(check):
    films = make_feed_rows(
        ("a", 2000, dict(home=1, pct=10, budget=9, marketing=1, score=1.0)),
        ("b", 2005, dict(home=2, pct=10, budget=5, marketing=1, score=2.0)),
        ("c", 2009, dict(home=900, pct=300, budget=4, marketing=1)),
        ("d", 2010, dict(pct=10)),
    )
    # The Spearman correlation for ranks (1.5, 1.5, 3) and (1, 2, 3) is sqrt(3) / 2.
    expected = [
        ("critic_score_pct", 3, 0.866025404),
        ("production_budget", 3, -1.0),
        ("marketing_spend", 3, None),
    ]
    check(
        jobs.score_gross_correlation,
        films,
        [(2000, *row) for row in [*expected, ("audience_avg_score", 2, None)]],
    )


def test_grosses_as_of(check):
    audience_updates = [
        (i, at(day), at(28), "A", "2001", None, None, 50)
        for i, day in enumerate([2, 3, 5, 7, 7])
    ]
    box_updates = [
        make_box_update(11, at(3), 0),
        make_box_update(10, at(3), 9),
        make_box_update(12, at(6), None),
    ]
    box_updates.append(make_box_update(13, at(1), 1, market="international"))
    updates = {
        "audience_updates": audience_updates + audience_updates[:1],
        "box_updates": box_updates,
    }
    as_of_matches = [
        (2, None, None, 50),
        (3, 11, 0, 0),
        (5, 11, 0, 0),
        (7, 12, None, 50),
        (7, 12, None, 50),
    ]
    expected = [
        (i, "a", 2001, at(day), 50, *rest)
        for i, (day, *rest) in enumerate(as_of_matches)
    ]
    check(jobs.gross_as_of_audience_update, updates, expected)


def test_daily_series(check):
    updates = [
        make_box_update(2, at(2, 23, 59), 10),
        make_box_update(1, at(2, 23, 59), 99),
        make_box_update(3, at(4), 7),
    ]
    updates += [
        make_box_update(4, at(5), None),
        make_box_update(5, at(6), 8),
        updates[0],
    ]
    daily_rows = [
        (2, 10, None, 2),
        (3, 10, 0, 0),
        (4, 7, -3, 1),
        (5, None, None, 1),
        (6, 8, None, 1),
    ]
    expected = [("a", 2001, "domestic", date(day), *rest) for day, *rest in daily_rows]
    check(jobs.daily_gross_series, {"box_updates": updates}, expected)


def test_weekly_chart(check):
    # March 2 and March 9 are Mondays.
    grosses = [
        ("b", 2, 1),
        ("b", 8, 5),
        ("b", 9, 8),
        ("b", 15, None),
        ("a", 3, 0),
        ("a", 10, 3),
        ("c", 8, 9),
    ]
    grosses += [("c", 9, 2), ("gap", 1, 1), ("gap", 9, 500)]
    updates = [
        make_box_update(i, at(day), gross, title)
        for i, (title, day, gross) in enumerate(grosses)
    ]
    chart = [(1, "a", 2001, 3, 3), (2, "b", 2001, 8, 3), (3, "c", 2001, 2, -7)]
    check(
        jobs.weekly_box_office_chart,
        {"box_updates": updates},
        [("domestic", date(9), *row) for row in chart],
    )


def test_delays(check):
    sent_times = [at(3, 12, 1), at(3, 11), at(3, 10, 59, 500_000), at(3, 11, 30), None]
    updates = [(i, sent_at, at(3, 12)) for i, sent_at in enumerate(sent_times)]
    tables = {
        "box_updates": updates + updates[:2],
        "audience_updates": [(1, None, at(4))],
    }
    expected = [("box_updates", date(3), 5, 2, 1, 1, 1_800.0, 3_659.5, 3_659.5)]
    check(
        jobs.provider_delay_report,
        tables,
        [*expected, ("audience_updates", date(4), 1, 0, 1, 0, None, None, None)],
    )

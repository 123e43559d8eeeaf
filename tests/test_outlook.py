"""Test box-office forecasts against hand-computed cases and backtest them against later actuals."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmerge.models.outlook import forecast_totals
from reelmerge.sources.tables import read_table
from tests.support import assert_same_rows, at, collect_rows, get_sample_data_dir, table

CUTOFF = datetime.datetime(2026, 4, 13, tzinfo=datetime.timezone.utc)


def make_box_updates_df(spark, rows: list[tuple]):
    update_types = {True: "withdraw", False: "set"}
    rows = [
        (sent_at, at(31), "domestic", update_types[gross is None], title, "2026", gross)
        for title, sent_at, gross in rows
    ]
    return table(
        spark, "box_updates", [(update_id, *row) for update_id, row in enumerate(rows)]
    )


def test_totals_use_updates_strictly_before_cutoff_and_each_horizon(spark):
    rows = [
        ("edge", at(9), 5),
        ("edge", at(9), 6),
        ("edge", at(10), 7),
        ("edge", at(17), 8),
        ("edge", at(24), 9),
    ]
    rows += [
        ("quiet", at(2), 2**63 - 1),
        ("recalled", at(3), 4),
        ("recalled", at(11), 5),
        ("recalled", at(20), None),
    ]
    rows += [
        ("gone", at(3), 4),
        ("gone", at(4), None),
        ("zero", at(3), 0),
        ("new", at(10), 3),
    ]
    expected = [
        ("edge", 7, 6, 7),
        ("edge", 14, 6, 8),
        ("recalled", 7, 4, 5),
        ("recalled", 14, 4, None),
    ]
    expected += [("quiet", days, 2**63 - 1, None) for days in (7, 14)]
    actual = forecast_totals(make_box_updates_df(spark, rows), at(10)).drop(
        "year", "market"
    )
    assert_same_rows(actual, [(*row, float(row[2])) for row in expected])
    assert forecast_totals(make_box_updates_df(spark, []), at(10)).isEmpty()


def test_steady_growth_is_extrapolated_and_applied_to_film_with_single_update(spark):
    rows = [("steady", at(day, 12), 100 * day) for day in range(1, 29)] + [
        ("new", at(28, 12), 28)
    ]
    actual = collect_rows(
        forecast_totals(make_box_updates_df(spark, rows), at(29), [7]).orderBy(
            "unified_title"
        )
    )
    assert [row[-1] for row in actual] == [
        pytest.approx(33, abs=1),
        pytest.approx(3_500, rel=0.01),
    ]


def test_sample_forecasts_beat_naive_baseline_without_data_leakage(spark):
    updates_df = read_table(spark, get_sample_data_dir("sf0.01"), "box_updates")
    forecasts = forecast_totals(updates_df, CUTOFF).toArrow()
    for _, rows in (
        forecasts.to_pandas().query("actual_gross > 0").groupby("horizon_days")
    ):
        errors = [
            np.log(pred / rows.actual_gross).abs().median()
            for pred in (rows.forecast_gross, rows.last_gross)
        ]
        assert len(rows) > 100 and errors[0] < 0.3 * errors[1]
    pre_cutoff_df = updates_df.where(F.col("sent_at") < F.lit(CUTOFF))
    replayed_df = forecast_totals(
        pre_cutoff_df.union(pre_cutoff_df).repartition(5), CUTOFF
    )
    assert_same_rows(
        replayed_df.drop("actual_gross"), forecasts.drop_columns("actual_gross")
    )

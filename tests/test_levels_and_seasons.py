"""Unusual hours, correlated metrics and seasons on small made-up series,
against plain Python versions."""

from __future__ import annotations

import datetime as dt
from statistics import correlation, mean, median

import pytest

from tidemark.operators.levels import correlated_metrics, unusual_hours
from tidemark.operators.seasons import seasonally_adjusted

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
SCHEMA = "metric string, series_key string, host string, ts timestamp, value double"


def hourly(spark, series):
    """Points from {(metric, key, host): {hour: value}}."""
    rows = [(*name, T0 + dt.timedelta(hours=h, minutes=5), float(v)) for name, values in series.items() for h, v in values.items()]
    return spark.createDataFrame([*rows, *rows[:3]], SCHEMA)


def test_unusual_hours_are_judged_by_hour_of_day(spark):
    days, habit = range(9), {2: 10, 14: 100}
    busy = {24 * d + h: level + (d % 3) for d in days for h, level in habit.items()}
    busy[24 * 4 + 2] = 100  # usual at 14:00, but not at 2:00
    flat = {24 * d: 0.1 * 3 for d in days} | {24 * 5: 7}
    for shift in (0, 1000):
        pts = hourly(spark, {("m", "busy", "a"): {h: v + shift for h, v in busy.items()}, ("m", "flat", "a"): flat})
        (row,) = unusual_hours(pts).collect()
        usual = {h: median(v for t, v in busy.items() if t % 24 == h) for h in habit}
        spread = median(abs(v - usual[t % 24]) for t, v in busy.items())
        assert (row.series_key, row.hour.astimezone(UTC)) == ("busy", T0 + dt.timedelta(hours=98))
        assert (row.level, row.usual) == (100 + shift, usual[2] + shift)
        assert row.score == pytest.approx(0.6745 * (100 - usual[2]) / spread)


def test_metrics_are_correlated_over_shared_hours(spark):
    x, y = {0: 1, 1: 5, 2: 2, 3: 9, 7: 4}, {0: 3, 1: 4, 2: 8, 3: 1, 9: 4}
    series = {
        ("x", "k", "a"): x, ("y", "k", "a"): y, ("X", "k", "a"): {h: 0.1 for h in range(9)},
        ("z", "k", "a"): {0: 1, 1: 2}, ("y", "k", "b"): y, ("x", "k", None): x, ("y", "l", None): y,
    }
    got = {(r.host, r.metric_a, r.metric_b): (r.n_hours, r.correlation) for r in correlated_metrics(hourly(spark, series), "host").collect()}
    want = correlation([x[h] for h in range(4)], [y[h] for h in range(4)])
    assert got == {("a", "x", "y"): (4, pytest.approx(want)), ("a", "X", "x"): (5, None), ("a", "X", "y"): (4, None)}


@pytest.mark.parametrize("periods", [4, 12])
def test_seasons_add_up_to_zero_and_leave_the_trend(spark, periods):
    step, season = 12 // periods, [(-1) ** i * (i // 2 + 1) for i in range(periods)]
    season = [s - mean(season) for s in season]
    times = [dt.datetime(2000 + i // periods, i % periods * step + 1, 1, tzinfo=UTC) for i in range(4 * periods)]
    rows = [("s", t, 3.0 * i + season[i % periods] + e) for i, t in enumerate(times) for e in (-1, 1)]
    rows += [("short", t, 1.0) for t in times[:periods]]
    got = seasonally_adjusted(spark.createDataFrame(rows, "name string, ts timestamp, value double"), ["name"]).orderBy("name", "ts").collect()
    whole, short = got[:len(times)], got[len(times):]
    assert [r.trend for r in whole] == [
        pytest.approx(3 * i) if periods // 2 <= i < len(times) - periods // 2 else None for i in range(len(times))
    ]
    assert [r.season for r in whole] == pytest.approx(season * 4)
    assert [r.adjusted for r in whole] == pytest.approx([3 * i for i in range(len(times))])
    assert {(r.trend, r.season, r.adjusted) for r in short} == {(None, None, None)}


def test_a_missing_period_interrupts_the_trend(spark):
    """Without quarter 7 of 0 to 15, no year from 5 to 9 is whole."""
    quarters = [i for i in range(16) if i != 7]
    rows = [("s", dt.datetime(2000 + i // 4, i % 4 * 3 + 1, 1, tzinfo=UTC), 1.0) for i in quarters]
    got = seasonally_adjusted(spark.createDataFrame(rows, "name string, ts timestamp, value double"), ["name"]).orderBy("ts").collect()
    assert [i for i, r in zip(quarters, got, strict=True) if r.trend is not None] == [2, 3, 4, 10, 11, 12, 13]

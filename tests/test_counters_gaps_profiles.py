"""Counter growth, reporting gaps, calendar periods and daily profiles on
small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import T0
from tidemark.functions.buckets import buckets_between
from tidemark.operators.downsample import downsample, fill_buckets
from tidemark.operators.expressions import Operand, bucketed_operands
from tidemark.operators.gaps import reporting_gaps
from tidemark.operators.profiles import clustered, daily_profiles
from tidemark.operators.series import growth

SCHEMA = "metric string, series_key string, tags map<string,string>, ts timestamp, value double"


def series(spark, seconds_and_values, name="s", tags=None):
    rows = [("m", name, tags or {}, T0 + dt.timedelta(seconds=s), float(v)) for s, v in seconds_and_values]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_counter_that_restarts_at_midnight_counts_from_zero(spark):
    """The last value of the first day is 50; midnight brings 7, then 9."""
    pts = series(spark, [(86_000, 10), (86_399, 50), (86_400, 7), (90_000, 9), (400_000, 9)])
    days = growth(pts).groupBy(F.to_date("ts").alias("day")).agg(F.sum("grown").alias("n"), F.count_if("restarted").alias("r"))
    got = {r.day.day: (r.n, r.r) for r in days.collect()}
    assert got == {1: (40, 0), 2: (7 + 2, 1), 5: (0, 0)}
    assert growth(series(spark, [(5, 3)])).count() == 0


def test_three_times_the_usual_interval_is_no_gap(spark):
    steps = [10, 10, 30, 10, 30.001, 10, 10, 500]
    times = np.concatenate(([0], np.cumsum(steps))).tolist()
    pts = series(spark, [(t, 1) for t in times] + [(10, 5), (10, 5)])
    got = reporting_gaps(pts).orderBy("gap_start").collect()
    assert [(r.gap_seconds, r.usual_seconds) for r in got] == [(30.001, 10), (500, 10)]
    assert got[1].gap_end.astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=times[-1])


@pytest.mark.parametrize("unit, want", [("month", 15), ("quarter", 5), ("year", 2), ("1d", 396)])
def test_buckets_cover_calendar_periods(spark, unit, want):
    first, last = (F.lit(dt.datetime(*day, 23, 59, tzinfo=dt.timezone.utc)) for day in ((2024, 1, 31), (2025, 3, 1)))
    (row,) = spark.range(1).select(buckets_between(first, last, unit).alias("b")).collect()
    starts = [b.astimezone(dt.timezone.utc) for b in row.b]
    assert len(starts) == want and starts == sorted(set(starts))
    assert all((b.hour, b.minute) == (0, 0) and (unit == "1d" or b.day == 1) for b in starts)


def test_fill_by_month(spark):
    pts = series(spark, [(0, 4), (70 * 86_400, 6)])
    filled = fill_buckets(downsample(pts, "month", "avg"), "month", dt.datetime(2024, 2, 10), dt.datetime(2024, 6, 1), "null")
    assert [(r.bucket.month, r.value, r.filled) for r in filled.orderBy("bucket").collect()] == [
        (2, None, True), (3, 4, False), (4, None, True), (5, 6, False), (6, None, True)
    ]


def test_operands_with_their_own_filters(spark):
    """A series that matches both operands counts in both."""
    pts = series(spark, [(0, 4), (60, 8), (7_200, 1)], "x", {"dc": "x"}).unionByName(series(spark, [(0, 10)], "y", {"dc": "y"}))
    both = {"a": Operand("m", {"dc": "x"}), "b": Operand("m", {"dc": "x|y"}), "c": Operand("none")}
    got = bucketed_operands(pts, both, "1h", policy=-1).orderBy("ts").collect()
    assert [(r.a, r.b, r.c) for r in got] == [(6, 16, -1), (-1, -1, -1), (1, 1, -1)]
    assert bucketed_operands(pts, {"c": Operand("none")}, "1h", start=T0, end=T0).count() == 0


def test_profiles_fill_missing_hours_with_the_mean(spark):
    pts = series(spark, [(0, 1), (86_400, 3), (7_200, 8)]).withColumn("host", F.lit("h"))
    (row,) = daily_profiles(pts).collect()
    assert row.profile == [2, 5, 8] + [5] * 21


@pytest.mark.parametrize("distinct", [1, 3, 4, 60])
def test_no_host_is_nearer_to_another_center(spark, distinct):
    random = np.random.default_rng(distinct)
    shapes = random.normal(0, 1, (distinct, 24)).round(3)
    shapes[0] += 500
    rows = [(f"h{i}", shapes[i % distinct].tolist()) for i in range(150)]
    got = clustered(spark.createDataFrame(rows, "host string, profile array<double>")).collect()
    clusters: dict = {}
    for r in got:
        clusters.setdefault(r.cluster, []).append(r.profile)
    assert len(got) == 150 and set(clusters) == set(range(min(4, distinct)))
    centers = {c: np.mean(own, axis=0) for c, own in clusters.items()}
    for r in got:
        distance = {c: math.dist(r.profile, center) for c, center in centers.items()}
        assert distance[r.cluster] <= 1.01 * min(distance.values()) + 1e-9
    assert len({(tuple(r.profile), r.cluster) for r in got}) == distinct


def test_no_hosts(spark):
    assert clustered(spark.createDataFrame([], "host string, profile array<double>")).count() == 0

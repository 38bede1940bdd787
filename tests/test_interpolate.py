"""Series with unequal times, swept or met one by one, against a brute-force version."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from rows import T0
from tidemark.operators.aggregate import aggregate_across
from tidemark.operators.interpolate import linear_aggregate


@pytest.fixture(scope="module")
def points(spark):
    """Made up for the test: series of different pace and length, one point
    alone, one time given twice, and one series that spans many hours."""
    random = np.random.default_rng(2)
    rows = []
    for series, (step, size) in enumerate([(60, 200), (977, 30), (20_000, 5), (61, 1), (3_600, 12), (1, 90)]):
        begin = int(random.integers(0, 7_200))
        for i in range(size):
            rows.append(("ab"[series % 2], "m", f"s{series}", {"s": str(series)}, begin + i * step, float(random.normal(0, 100))))
    rows.append(rows[3][:-1] + (5.0,))
    return [(*r[:4], T0 + dt.timedelta(seconds=r[4]), r[5]) for r in rows]


SCHEMA = "g string, metric string, series_key string, tags map<string,string>, ts timestamp, value double"


def brute(points):
    series = {}
    for g, _, s, _, t, v in points:
        series.setdefault((g, s), {}).setdefault(t, []).append(v)
    lines = {k: sorted((t.timestamp(), sum(v) / len(v)) for t, v in own.items()) for k, own in series.items()}
    out = {}
    for g in "ab":
        own = [line for (group, _), line in lines.items() if group == g]
        for t in {t for line in own for t, _ in line}:
            xs = [np.interp(t, *zip(*line)) for line in own if line[0][0] <= t <= line[-1][0]]
            out[g, t] = (sum(xs), sum(xs) / len(xs), max(xs), len(xs))
    return out


@pytest.mark.parametrize("slot_ms", [3_600_000, 600_000, 86_400_000])
def test_sweep_and_single_contributions_match_brute_force(spark, points, slot_ms):
    df, want = spark.createDataFrame(points, SCHEMA), brute(points)
    swept = linear_aggregate(df, ["g"], ["sum", "avg", "count"], slot_ms).collect()
    single = linear_aggregate(df, ["g"], ["sum", "avg", "max"], slot_ms).collect()
    assert len(swept) == len(single) == len(want)
    for r in swept:
        total, mean, _, n = want[r.g, r.ts.astimezone(dt.timezone.utc).timestamp()]
        assert math.isclose(r["sum"], total, abs_tol=1e-7) and math.isclose(r["avg"], mean, abs_tol=1e-7)
        assert r["count"] == r.n_series == n
    for r in single:
        total, mean, top, n = want[r.g, r.ts.astimezone(dt.timezone.utc).timestamp()]
        assert math.isclose(r["sum"], total, abs_tol=1e-9) and math.isclose(r["max"], top, abs_tol=1e-9) and r.n_series == n


def test_none_keeps_series_apart(spark, points):
    df = spark.createDataFrame(points, SCHEMA)
    got = aggregate_across(df, "none", group_tags=["s"], count_series=True).collect()
    assert len(got) == len({(r[2], r[4]) for r in points})
    assert {r.group_key for r in got} == {r[2] for r in points} and {r.n_series for r in got} == {1}
    with pytest.raises(ValueError):
        aggregate_across(df, ["none", "sum"])

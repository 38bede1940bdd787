"""Operators without a SQL statement of their result, checked against a
brute-force version or an exact round trip."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import raw_rows, sample_rows
from tidemark.operators import sketches
from tidemark.operators.features import forecast_errors
from tidemark.operators.payloads import write_payloads
from tidemark.operators.series import assemble, upsert
from tidemark.plans import point_jobs
from tidemark.plans.tables import points
from tidemark.sources.points import valid_points


def _exact_percentile(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_bucket_percentile_stays_in_rank_band(spark, data_root):
    pts = points(spark, str(data_root / "odd"), "app.http.latency_ms")
    got = sketches.bucket_percentile(pts, 0.95, "1h").collect()
    cells = pts.withColumn("bucket", F.timestamp_millis(F.unix_millis("ts") - F.unix_millis("ts") % 3_600_000))
    exact = {}
    for r in cells.groupBy("metric", "series_key", "bucket").agg(F.collect_list("value").alias("vs")).collect():
        exact[(r.metric, r.series_key, r.bucket)] = r.vs
    assert len(got) == len(exact)
    for r in got:
        vs = exact[(r.metric, r.series_key, r.bucket)]
        assert r.n == len(vs)
        lo, hi = _exact_percentile(vs, 0.94), _exact_percentile(vs, 0.96)
        assert lo - 1e-9 <= r.p95 <= hi + 1e-9


def test_series_count_within_error(spark, data_root):
    pts = points(spark, str(data_root / "sf0.01"))
    est = {(r.metric, r.day): r.n_series for r in sketches.series_count_per_day(pts, 0.01).collect()}
    exact = pts.groupBy("metric", F.to_date("ts").alias("day")).agg(F.count_distinct("series_key").alias("n"))
    for r in exact.collect():
        assert abs(est[(r.metric, r.day)] - r.n) <= max(1, 0.05 * r.n)


def test_write_payloads_round_trip(spark):
    pts = valid_points(raw_rows(spark, sample_rows()))
    payloads = write_payloads(pts, 20).collect()
    per_series = {}
    for r in payloads:
        body = json.loads(r.payload)
        assert len(body) == r.n_points <= 20
        per_series.setdefault((r.metric, r.series_key), []).append((r.batch, body))
    for batches in per_series.values():
        batches.sort()
        sizes = [len(b) for _, b in batches]
        assert all(s == 20 for s in sizes[:-1])
    sent = sorted((o["metric"], o["timestamp"], o["value"]) for _, bs in per_series.items() for _, b in bs for o in b)
    want = sorted((r.metric, r.ms, r.value) for r in pts.select("metric", F.unix_millis("ts").alias("ms"), "value").collect())
    assert sent == want


def test_assemble_round_trip(spark):
    pts = valid_points(raw_rows(spark, sample_rows()))
    lists = assemble(pts)
    back = lists.select("metric", "series_key", F.inline(F.arrays_zip("timestamps", "values")))
    want = sorted(pts.select("metric", "series_key", "ts", "value").collect())
    assert sorted(tuple(r) for r in back.collect()) == [tuple(r) for r in want]
    for r in lists.collect():
        assert list(r.timestamps) == sorted(r.timestamps)


def test_upsert_is_idempotent_and_latest_wins(spark):
    pts = valid_points(raw_rows(spark, sample_rows()))
    once = upsert(pts)
    twice = upsert(once.withColumn("series_key", F.col("series_key")).unionByName(pts, allowMissingColumns=True)
                   .select(*once.columns))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == pts.select("metric", "series_key", "ts").distinct().count()
    # The late re-sent point (value 99, received two days later) wins at its time.
    late = once.where(F.col("request_id") == 300).collect()
    assert [r.value for r in late] == [99.0]


def test_bucket_percentile_sketch_for_big_buckets(spark, data_root):
    pts = points(spark, str(data_root / "sf0.01"), "app.http.latency_ms")
    # Made up for the test: one hot bucket of 30,000 points.
    rng = np.random.default_rng(3)
    hot = spark.createDataFrame(
        [("app.http.latency_ms", "{}", dt.datetime(2024, 3, 1, 0, 30), float(x)) for x in rng.lognormal(3, 1, 30_000)],
        "metric string, series_key string, ts timestamp, value double",
    )
    mixed = pts.select("metric", "series_key", "ts", "value").unionByName(hot)
    got = {(r.series_key, r.bucket): r for r in sketches.bucket_percentile(mixed, 0.95, "1h").collect()}
    hot_row = got[("{}", dt.datetime(2024, 3, 1))]
    vs = [r.value for r in hot.collect()]
    assert hot_row.n == 30_000
    assert _exact_percentile(vs, 0.94) <= hot_row.p95 <= _exact_percentile(vs, 0.96)


def test_number_points_matches_a_global_ordering(spark):
    from tidemark.operators.payloads import number_points

    # Made up for the test: two series over ten hours, with repeated times.
    rng = np.random.default_rng(11)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for key in ("a", "b"):
        for _ in range(400):
            rows.append(("m", key, t0 + dt.timedelta(seconds=int(rng.integers(0, 36_000))), float(rng.integers(0, 5))))
    df = spark.createDataFrame(rows, "metric string, series_key string, ts timestamp, value double")
    got = sorted((r.series_key, r.seq, r.ts, r.value) for r in number_points(df).collect())
    want = []
    for key in ("a", "b"):
        ordered = sorted((ts, v) for _, k, ts, v in rows if k == key)
        want += [(key, i, ts, v) for i, (ts, v) in enumerate(ordered)]
    assert got == sorted(want)


def test_series_json_round_trip(spark, data_root, scratch):
    from tidemark.plans import point_jobs

    data_dir = str(data_root / "odd")
    out = f"{scratch}/series-json-test"
    rows = point_jobs.export_series_json(spark, data_dir, out).collect()
    day = points(spark, data_dir).where(
        (F.col("ts") >= dt.datetime(2024, 3, 10)) & (F.col("ts") <= dt.datetime(2024, 3, 11))
    )
    want = {}
    for r in day.groupBy("metric", "series_key", F.unix_millis("ts").alias("ms")).agg(F.avg("value").alias("v")).collect():
        want.setdefault((r.metric, r.series_key), {})[str(r.ms)] = r.v
    assert len(rows) == len(want)
    for r in rows:
        doc = json.loads(r.json)
        assert doc["metric"] == r.metric
        assert json.dumps(dict(sorted(doc["tags"].items())), separators=(",", ":"), ensure_ascii=False) == r.series_key
        assert {k: float(v) for k, v in doc["dps"].items()} == pytest.approx(want[(r.metric, r.series_key)])
        assert r.n_points == len(doc["dps"])
    lines = spark.read.text(f"{out}/json").count()
    assert lines == len(rows)


def test_neighbours_across_chunks_with_gaps(spark):
    from tidemark.operators.neighbours import with_neighbours

    # Made up for the test: two series with points hours apart and empty hours between.
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for key in ("a", "b"):
        seconds = sorted(set(int(x) for x in rng.integers(0, 20 * 3600, 60)))
        rows += [("m", key, t0 + dt.timedelta(seconds=s), float(i)) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "metric string, series_key string, ts timestamp, value double")
    got = {(r.series_key, r.ts): (r.prev_ts, r.prev_value, r.next_ts, r.next_value)
           for r in with_neighbours(df, ["metric", "series_key"]).collect()}
    for key in ("a", "b"):
        pts = sorted((ts, v) for _, k, ts, v in rows if k == key)
        for i, (ts, _) in enumerate(pts):
            prev = pts[i - 1] if i > 0 else (None, None)
            nxt = pts[i + 1] if i + 1 < len(pts) else (None, None)
            assert got[(key, ts)] == (*prev, *nxt)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_series_is_forecast_and_beats_persistence(spark, data_root, folder):
    data_dir = str(data_root / folder)
    out = point_jobs.learned_series_analysis(spark, data_dir).cache()
    hours = points(spark, data_dir).select("metric", "series_key", F.date_trunc("hour", "ts").alias("ts")).distinct()
    assert out.count() == hours.count()
    assert hours.join(out, on=["metric", "series_key", "ts"], how="left_anti").isEmpty()
    assert out.where(F.col("predicted").isNull() | F.isnan("predicted")).isEmpty()
    errors = forecast_errors(out.where(F.col("split") == "test"), ["metric", "series_key"])
    heavy = errors.where((F.col("n") >= 50) & (F.col("rmse_naive") > 0)).collect()
    assert len(heavy) > 10
    better = [r.rmse_model < r.rmse_naive for r in heavy]
    assert sum(better) > 0.8 * len(better)


def test_percentiles_hold_no_timestamp_in_memory(spark, data_root):
    out = point_jobs.aggregate_percentiles(spark, str(data_root / "sf0.001"))
    assert "percentile(" not in out._jdf.queryExecution().optimizedPlan().toString()

"""Small raw point tables built by the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.points import RAW_POINT_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def raw_rows(spark, rows):
    """Raw collector rows (request_id, metric, ts, value, tags, received_at);
    tags is a list of (key, value) pairs or None."""
    fixed = [
        (rid, m, ts, v, None if tags is None else [{"key": k, "value": x} for k, x in tags], rec)
        for rid, m, ts, v, tags, rec in rows
    ]
    return spark.createDataFrame(fixed, RAW_POINT_SCHEMA)


def sample_rows():
    """Made up for the tests: valid points of two series, one late point,
    exact repeats, and rows that break each validation rule."""
    s = int(T0.timestamp())
    host_a = [("host", "a"), ("dc", "x")]
    host_b = [("dc", "x"), ("host", "b")]
    rec = T0 + dt.timedelta(hours=1)
    rows = []
    for i in range(40):
        rows.append((i, "cpu", s + 20 * i, str(i % 7), host_a, rec + dt.timedelta(seconds=i)))
        rows.append((100 + i, "cpu", (s + 30 * i) * 1000, f" {i / 4} ", host_b, rec + dt.timedelta(seconds=i)))
    rows.append((300, "cpu", s + 5, "99", host_a, rec + dt.timedelta(days=2)))      # late
    rows.append((301, "cpu", s + 20, "1", host_a, rec + dt.timedelta(seconds=1)))   # repeat of i=1
    rows.append((301, "cpu", s + 20, "1", host_a, rec + dt.timedelta(seconds=1)))
    rows.append((400, "  ", s, "1", host_a, rec))                                  # blank metric
    rows.append((401, "cpu", None, "1", host_a, rec))                              # no time
    rows.append((402, "cpu", -5, "1", host_a, rec))                                # negative time
    rows.append((403, "cpu", s, "NaN", host_a, rec))                               # not finite
    rows.append((404, "cpu", s, "1,5", host_a, rec))                               # decimal comma
    rows.append((405, "cpu", s, "2", [("host", "a"), ("host", "b")], rec))         # repeated key
    rows.append((406, "mem", s, "3", None, rec))                                   # no tags: valid
    return rows

"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_to_timestamp
from tidemark.functions.periods import period_start
from tidemark.functions.tags import series_key, tag_predicate
from tidemark.functions.timerange import interval_millis, resolve_bound
from tidemark.functions.values import parse_number

UTC = dt.timezone.utc


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        "1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0, "2E-2": 0.02,
        "NaN": None, "inf": None, "-inf": None, "n/a": None, "": None, "1,5": None,
        "0x10": None, "1e400": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", parse_number(F.col("t")).alias("n")).collect()}
    assert got == cases


def test_epochs_in_seconds_or_milliseconds(spark):
    df = spark.createDataFrame([(1709251200,), (1709251200123,), (-1,), (None,), (10**17,)], "raw long")
    got = [r.ts for r in df.select(epoch_to_timestamp(F.col("raw")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1)
    assert got[1] == dt.datetime(2024, 3, 1, 0, 0, 0, 123000)
    assert got[2:] == [None, None, None]


def test_period_labels(spark):
    df = spark.createDataFrame([("2000M01",), ("2000M12",), ("2000Q1",), ("2001Q4",), ("2000M13",), ("x",)], "l string")
    got = [r.ts for r in df.select(period_start(F.col("l")).alias("ts")).collect()]
    assert got[:4] == [dt.datetime(2000, 1, 1), dt.datetime(2000, 12, 1), dt.datetime(2000, 1, 1),
                       dt.datetime(2001, 10, 1)]
    assert got[4:] == [None, None]


def test_series_key_ignores_tag_order(spark):
    df = spark.createDataFrame(
        [({"host": "a", "dc": "x"},), ({"dc": "x", "host": "a"},), ({},), ({"k": 'q"é\n'},)],
        "tags map<string,string>",
    )
    keys = [r.k for r in df.select(series_key(F.col("tags")).alias("k")).collect()]
    assert keys[0] == keys[1] == '{"dc":"x","host":"a"}'
    assert keys[2] == "{}"
    assert keys[3] == '{"k":"q\\"é\\n"}'


def test_tag_predicate_literals_lists_and_wildcards(spark):
    df = spark.createDataFrame(
        [({"dc": "ams1", "env": "prod"},), ({"dc": "fra2", "env": "PROD"},), ({"env": "prod"},),
         ({"dc": "sin1", "env": "prod"},)],
        "tags map<string,string>",
    )
    pred = tag_predicate(F.col("tags"), {"dc": "ams1|fra2|sin1", "env": ["prod"]})
    assert [r.ok for r in df.select(pred.alias("ok")).collect()] == [True, False, False, True]
    wild = tag_predicate(F.col("tags"), {"dc": "*"})
    assert [r.ok for r in df.select(wild.alias("ok")).collect()] == [True, True, False, True]


def test_relative_bounds():
    now = dt.datetime(2024, 3, 29, tzinfo=UTC)
    assert resolve_bound("36h-ago", now) == dt.datetime(2024, 3, 27, 12, tzinfo=UTC)
    assert resolve_bound("1w-ago", now) == dt.datetime(2024, 3, 22, tzinfo=UTC)
    assert resolve_bound("now", now) == now
    assert interval_millis("15m") == 900_000


def test_wide_csv_file_to_points(spark, scratch):
    from tidemark.sources.wide_csv import read_csv_file, table_to_points

    path = f"{scratch}/rain.csv"
    # Made up for the test: a small wide file with a missing cell, a text
    # cell, a quarter label and a line whose label is not a period.
    with open(path, "w") as f:
        f.write("Period,North.Island, South\n2000M01, 1.5,-\n2000Q2,2,x\ntotal,9,9\n")
    pts = table_to_points(read_csv_file(spark, path), "rain")
    got = sorted((r.metric, r.series, r.ts, r.value) for r in pts.collect())
    assert got == [
        ("rain", "North.Island", dt.datetime(2000, 1, 1), 1.5),
        ("rain", "North.Island", dt.datetime(2000, 4, 1), 2.0),
    ]


def test_series_key_round_trips_awkward_text(spark):
    import json
    import random

    # Made up for the test: tag texts with quotes, backslashes, control
    # characters, separators and non-ASCII characters.
    rnd = random.Random(1)
    alphabet = ['a', 'Z', ' ', '"', '\\', '/', '\n', '\t', '\x00', '\x1f', '\x7f', 'é', '中', '😀', ',', ':', '{']
    maps = []
    for _ in range(200):
        m = {}
        for _ in range(rnd.randint(0, 4)):
            key = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 4)))
            m[key] = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4)))
        maps.append((m,))
    df = spark.createDataFrame(maps, "tags map<string,string>")
    for r in df.select("tags", series_key(F.col("tags")).alias("k")).collect():
        members = json.loads(r.k, object_pairs_hook=list)
        assert dict(members) == r.tags
        assert [k.encode("utf-8") for k, _ in members] == sorted(k.encode("utf-8") for k in r.tags)
        assert "\n" not in r.k

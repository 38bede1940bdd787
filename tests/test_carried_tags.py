"""Aggregations by series: no task sorts its points to carry their tags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.tags import series_key, tags_of_key
from tidemark.operators.catalog import series_catalog
from tidemark.operators.downsample import downsample
from tidemark.plans import remote_jobs

TAGS = [{}, {"host": "a", "dc": "ams1"}, {"path": '/é "q" \\ \t\n\x01', "": "", "z": "{}"}]


@pytest.fixture
def points(spark):
    rows = [("m", dt.datetime(2024, 3, 1 + i, 5), float(i), tags) for i in range(2) for tags in TAGS]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double, tags map<string,string>").withColumn(
        "series_key", series_key(F.col("tags"))
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_gives_its_tags_back(points):
    got = points.select("tags", tags_of_key(F.col("series_key")).alias("back")).collect()
    assert all(r.tags == r.back for r in got)


@pytest.mark.parametrize("job", [series_catalog, lambda p: downsample(p, "1h")])
def test_points_are_not_sorted_for_their_tags(points, job):
    out = job(points)
    assert "Sort" not in plan(out)
    found = {r.series_key: r.tags for r in out.select("series_key", "tags").collect()}
    assert len(found) == len(TAGS) and all(tags in TAGS for tags in found.values())


def test_payloads_are_cut_from_points_parsed_once(spark, points, monkeypatch):
    """The points count as parsed if the batches come from a table of them."""
    seen = []
    cut = remote_jobs.write_payloads
    monkeypatch.setattr(remote_jobs, "write_payloads", lambda pts, size: seen.append(pts.inputFiles()) or cut(pts, size))
    receipts = remote_jobs._send(spark, points, lambda url, body: (204, ""))
    assert [r.n_points for r in receipts.collect()] == [2, 2, 2]
    assert seen[0] and all("/staged-" in f for f in seen[0])

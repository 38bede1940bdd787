"""Time ranges reach the file reader, and still cut exactly."""

from __future__ import annotations

import datetime as dt

from rows import T0, raw_rows
from tidemark.plans import input_jobs, query_jobs
from tidemark.sources.points import load_points


def pushed(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("PushedFilters"):].split("ReadSchema")[0]


def test_plans_push_the_time_range(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert "GreaterThanOrEqual(ts," in pushed(query_jobs.series_query(spark, folder))
    assert "GreaterThanOrEqual(ts," in pushed(input_jobs.daily_peak_sum(spark, folder))


def test_range_ends_in_seconds_and_milliseconds(spark, scratch):
    """Made up for the test: points around both ends, in both units."""
    s = int(T0.timestamp())
    epochs = [s - 1, s, s + 60, s + 61, s * 1000 - 1, s * 1000, (s + 60) * 1000, (s + 60) * 1000 + 1]
    path = f"{scratch}/range-ends"
    raw_rows(spark, [(i, "cpu", ts, "1", None, T0) for i, ts in enumerate(epochs)]).write.parquet(path)

    def ids(*bounds):
        return sorted(r.request_id for r in load_points(spark, path, "cpu", *bounds).collect())

    end = T0 + dt.timedelta(minutes=1)
    assert ids(T0, end) == [1, 2, 5, 6]
    assert ids(T0, None) == [1, 2, 3, 5, 6, 7]
    assert ids(None, end) == [0, 1, 2, 4, 5, 6]
    assert ids("1m-ago", "now", end) == [1, 2, 5, 6]


def scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan parquet")


def test_sub_queries_share_one_scan(spark, data_root):
    folder = str(data_root / "sf0.001")
    for job in (query_jobs.several_subqueries, query_jobs.query_summary, query_jobs.series_query_merged):
        assert scans(job(spark, folder)) == 1

"""Sub-queries run together give what each gives alone, rates included."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle_compare import diff_frames, spark_frame
from rows import T0, raw_rows, sample_rows
from tidemark.operators.query import SubQuery, query_summary, run_subqueries, run_subquery
from tidemark.sources.points import valid_points

END = T0 + dt.timedelta(hours=2)
QUERIES = [
    SubQuery("cpu", {"host": "a|b"}, "sum"), SubQuery("cpu", {"host": "*"}, "p90", group_by=["dc"]),
    SubQuery("cpu", {"host": "a"}, "sum", rate=True), SubQuery("mem", {}, "count"), SubQuery("cpu", {"dc": "x"}, "none"),
    SubQuery("cpu", {"dc": "x"}, "none", rate=True), SubQuery("nothing", {}, "avg"),
]


@pytest.fixture(scope="module")
def points(spark):
    return valid_points(raw_rows(spark, sample_rows()))


def test_each_sub_query_gives_what_it_gives_alone(points):
    together = run_subqueries(points, QUERIES, T0, END)
    for i, q in enumerate(QUERIES):
        own = together.where(f"query_index = {i}").drop("query_index")
        alone = run_subquery(points, q, T0, END)
        assert diff_frames(spark_frame(own), spark_frame(alone)) == ""
    assert together.where("query_index = 4").select("group_key").distinct().count() == 2


@pytest.mark.parametrize("queries", [QUERIES, [q for q in QUERIES if not q.rate]])
def test_summary_counts_what_the_sub_queries_return(points, queries):
    results = run_subqueries(points, queries, T0, END).collect()
    summary = query_summary(points, queries, T0, END).collect()
    assert len(summary) == len(queries)
    for r in summary:
        own = [x for x in results if x.query_index == r.query_index]
        assert (r.points_out, r.groups_out) == (len(own), len({x.group_key for x in own}))
        assert r.metric == queries[r.query_index].metric and (r.points_in > 0) == (r.metric != "nothing")

"""Upkeep of stored tables: merging files, merging updates, rollups."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rows import T0, raw_rows, sample_rows
from tidemark.plans import store_jobs
from tidemark.plans.tables import points
from tidemark.sources import rollups, store
from tidemark.sources.points import valid_points


def files(path: str) -> dict[str, int]:
    """Data files and when they were written."""
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def content(spark, path: str) -> list:
    return sorted((tuple(sorted(r.tags.items())), *(x for x in r if not isinstance(x, dict))) for r in store.read_store(spark, path).collect())


@pytest.fixture
def filled(spark, scratch, request):
    """A store of two metrics filled in three loads, with repeats."""
    path = f"{scratch}/{request.node.name}"
    pts = valid_points(raw_rows(spark, sample_rows()))
    for _ in range(3):
        store.write_points(pts, path, partitions=3)
    return path


def test_compaction_keeps_every_row_and_leaves_one_file(spark, filled):
    before = content(spark, filled)
    assert len(files(filled)) > 2
    store.compact(spark, filled)
    merged = files(filled)
    assert len(merged) == store.partition_files(spark, filled).count()
    assert content(spark, filled) == before
    store.compact(spark, filled)
    assert files(filled) == merged


def test_large_partitions_are_merged_in_pieces(spark, filled):
    before = content(spark, filled)
    store.compact(spark, filled, file_bytes=6_000)
    assert content(spark, filled) == before


def test_compaction_stops_before_the_swap_if_rows_differ(spark, filled, monkeypatch):
    """Staging loses a row here, as a fault on the way might."""
    before, real = files(filled), store.staged
    monkeypatch.setattr(store, "staged", lambda df: real(df.limit(df.count() - 1)))
    with pytest.raises(RuntimeError):
        store.compact(spark, filled)
    assert files(filled) == before


def test_a_merge_rewrites_only_its_own_partitions(spark, scratch):
    """Made up for the test: three days, then a new value on the second."""
    path = f"{scratch}/merged"
    s, day = int(T0.timestamp()), 86_400
    first = [(i, "cpu", s + i * day // 4, str(i), [("host", "a")], T0) for i in range(12)]
    store.merge_points(spark, path, valid_points(raw_rows(spark, first)))
    before = files(path)
    update = [(50, "cpu", s + day, "99", [("host", "a")], T0 + dt.timedelta(hours=1)), (1, "cpu", s + day, "7", [("host", "a")], T0)]
    for _ in range(2):
        store.merge_points(spark, path, valid_points(raw_rows(spark, update)))
        after = files(path)
        changed = {p for p in before if after.get(p) != before[p]}
        assert changed == {p for p in before if "day=2024-03-02" in p}
        values = {r.ts.astimezone(dt.timezone.utc): r.value for r in store.read_store(spark, path).collect()}
        assert len(values) == 12 and values[T0 + dt.timedelta(days=1)] == 99


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_rollups_do_not_depend_on_the_order_of_loads(spark, scratch, data_root, order):
    """Days equal the totals of their hours, and hours those of all points."""
    path = f"{scratch}/rollups-{order[0]}"
    folder = str(data_root / "odd")
    chosen = lambda df: df.where(F.col("metric").isin("sys.cpu.user", "sys.mem.used"))
    loads = [chosen(load) for load in store_jobs.arrivals(spark, folder, 3)]
    for i in order:
        rollups.add_points(spark, path, loads[i])
    got = {(r.unit, r.metric, r.series_key, r.bucket): r for r in rollups.read_rollups(spark, path).collect()}
    want = rollups.hourly(chosen(points(spark, folder))).collect()
    assert sum(key[0] == "hour" for key in got) == len(want)
    totals: dict = {}
    for r in want:
        mine = got["hour", r.metric, r.series_key, r.bucket]
        assert (mine.n_points, mine.min_value, mine.max_value) == (r.n_points, r.min_value, r.max_value)
        assert math.isclose(mine.sum_value, r.sum_value, rel_tol=1e-9, abs_tol=1e-9)
        total = totals.setdefault((r.metric, r.series_key, mine.day), [0, 0.0])
        total[0] += r.n_points
        total[1] += r.sum_value
    days = {(r.metric, r.series_key, r.day): r for key, r in got.items() if key[0] == "day"}
    assert days.keys() == totals.keys()
    for key, (n, value) in totals.items():
        assert days[key].n_points == n and math.isclose(days[key].sum_value, value, rel_tol=1e-9, abs_tol=1e-9)


def test_described_partitions_match_their_points(spark, data_root):
    folder = str(data_root / "odd")
    got = {(r.metric, r.day): r for r in store_jobs.store_compaction(spark, folder).collect()}
    want = points(spark, folder).groupBy("metric", "day").agg(
        F.count("*").alias("n"), F.count_distinct("series_key").alias("series"), F.min("value").alias("low"), F.max("ts").alias("last")
    ).collect()
    assert len(got) == len(want)
    for r in want:
        mine = got[r.metric, r.day]
        assert (mine.n_points, mine.n_series, mine.min_value, mine.last_ts) == (r.n, r.series, r.low, r.last)
        assert mine.files_after == 1 <= mine.files_before
    assert any(r.files_before > 1 for r in got.values())

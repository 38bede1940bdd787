"""Decoding of stored remote-store answers, checked against a brute-force
decoding of the same bodies with Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from oracle_compare import Rows, diff_frames, spark_frame
from tidemark.plans import input_jobs

EPOCH = dt.datetime(1970, 1, 1)


def _ms(raw: int) -> int:
    return raw if abs(raw) >= 10**10 else raw * 1000


def _parse(body):
    """JSON with member order kept, so a repeated member can win by order."""
    try:
        return json.loads(body, object_pairs_hook=list)
    except (TypeError, ValueError):
        return None


def _ok(status) -> bool:
    return status is not None and 200 <= status <= 299


def _num(v):
    return None if v is None else float(v)


def _rows(spark, data_dir, table):
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select("answer_id", "status", "body").collect()


def brute_query_points(rows):
    out = []
    for r in rows:
        doc = _parse(r.body) if _ok(r.status) else None
        if not isinstance(doc, list):
            continue
        for series_no, entry in enumerate(doc):
            if not isinstance(entry, list):
                continue
            fields = dict(entry)
            if fields.get("metric") is None:
                continue
            tags = dict(fields.get("tags") or [])
            key = json.dumps(dict(sorted(tags.items())), separators=(",", ":"), ensure_ascii=False)
            points = {}
            for name, value in fields.get("dps") or []:
                points[_ms(int(name))] = _num(value)
            for ms, value in points.items():
                out.append((r.answer_id, series_no, fields["metric"], key,
                            EPOCH + dt.timedelta(milliseconds=ms), value))
    return out


def brute_expression_cells(rows):
    out = []
    for r in rows:
        doc = _parse(r.body) if _ok(r.status) else None
        if not isinstance(doc, list) or not isinstance(dict(doc).get("outputs"), list):
            continue
        for output in dict(doc)["outputs"]:
            o = dict(output)
            series = dict(o.get("dpsMeta") or []).get("series")
            for row_no, row in enumerate(o.get("dps") or []):
                ts = EPOCH + dt.timedelta(milliseconds=int(row[0]))
                for i, v in enumerate(row[1:], 1):
                    out.append((r.answer_id, o.get("id"), o.get("alias"), row_no, i, ts, _num(v), series))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_answers_decode_like_json(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = spark_frame(input_jobs.decode_query_answers(spark, data_dir))
    want = Rows(got.columns, brute_query_points(_rows(spark, data_dir, "query_answers")))
    assert diff_frames(got, want) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expression_answers_decode_like_json(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = spark_frame(input_jobs.decode_expression_answers(spark, data_dir))
    want = Rows(got.columns, brute_expression_cells(_rows(spark, data_dir, "expression_answers")))
    assert diff_frames(got, want) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undecodable_answers_are_the_skipped_ones(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {(r.source, r.answer_id): r.reason for r in input_jobs.undecodable_answers(spark, data_dir).collect()}
    want = {}
    for source, table, shape in (("query", "query_answers", lambda d: isinstance(d, list)),
                                 ("expression", "expression_answers",
                                  lambda d: isinstance(d, list) and isinstance(dict(d).get("outputs"), list))):
        for r in _rows(spark, data_dir, table):
            if not _ok(r.status):
                want[(source, r.answer_id)] = "status"
            elif not shape(_parse(r.body)):
                want[(source, r.answer_id)] = "json"
    assert got == want


def test_collapse_sums_each_time_row(spark, data_root):
    data_dir = str(data_root / "odd")
    cells = brute_expression_cells(_rows(spark, data_dir, "expression_answers"))
    groups = {}
    for answer_id, output_id, _, row_no, _, ts, v, _ in cells:
        groups.setdefault((answer_id, output_id, row_no, ts), []).append(v)
    want = []
    for (answer_id, output_id, row_no, ts), vs in groups.items():
        total = None if any(v is None for v in vs) else math.fsum(vs) if not any(math.isnan(v) for v in vs) else math.nan
        want.append((answer_id, output_id, row_no, ts, total, len(vs)))
    got = spark_frame(input_jobs.collapse_expression_answers(spark, data_dir))
    assert diff_frames(got, Rows(got.columns, want)) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_slices_keep_the_latest_answer(spark, data_root, folder):
    data_dir = str(data_root / folder)
    meta = {r.answer_id: (r.request, r.fetched_at) for r in
            spark.read.parquet(f"{data_dir}/query_answers.parquet").select("answer_id", "request", "fetched_at").collect()}
    best, holders = {}, {}
    for answer_id, series_no, metric, key, ts, value in brute_query_points(_rows(spark, data_dir, "query_answers")):
        request, fetched_at = meta[answer_id]
        k = (request, metric, key, ts)
        holders.setdefault(k, set()).add(answer_id)
        # An answer holding the same series twice: the later entry wins.
        rank = (fetched_at, answer_id, series_no)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, value)
    want = [(*k, v, len(holders[k])) for k, (_, v) in best.items()]
    got = spark_frame(input_jobs.merge_fetched_slices(spark, data_dir))
    assert diff_frames(got, Rows(got.columns, want)) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stats_summary_of_decoded_answers(spark, data_root, folder):
    data_dir = str(data_root / folder)
    want = []
    for r in _rows(spark, data_dir, "query_answers"):
        doc = _parse(r.body) if _ok(r.status) else None
        if not isinstance(doc, list) or not doc or not isinstance(doc[-1], list):
            continue
        summary = dict(doc[-1]).get("statsSummary")
        if not isinstance(summary, list):
            continue
        s = dict(summary)
        n_series = sum(1 for e in doc if isinstance(e, list) and dict(e).get("metric") is not None)
        want.append((r.answer_id, s.get("datapoints"), s.get("rawDatapoints"), s.get("aggregationTime"),
                     s.get("serializationTime"), s.get("storageTime"), _num(s.get("timeTotal")), n_series))
    got = spark_frame(input_jobs.answer_stats_summary(spark, data_dir))
    assert diff_frames(got, Rows(got.columns, want)) == ""

"""Remote write and read from the executors, against stores faked inside
the test process (no network): retries, receipts, slices and trimming."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.connector import remote
from tidemark.connector.http import Sender
from tidemark.connector.receipts import failed_batches, write_summary
from tidemark.operators.payloads import write_payloads
from tidemark.plans import remote_jobs
from tidemark.plans.tables import points


class FlakyStore:
    """Made up for the test: gives no answer to the first ``fails``
    attempts of every body, then 204; bodies of metric 'bad' get 400."""

    def __init__(self, fails: int):
        self.fails = fails
        self.seen = defaultdict(int)

    def __call__(self, url, body):
        if '"bad"' in body:
            return 400, '{"error": "made up rejection"}'
        self.seen[body] += 1
        if self.seen[body] <= self.fails:
            return None, "connection refused"
        return 204, ""


class AnsweringStore:
    """Made up for the test: answers query requests from a list of points
    (metric, tags, epoch ms, value), returning one millisecond more than
    asked for at the end, as a careless store might."""

    def __init__(self, pts):
        self.pts = pts

    def __call__(self, url, body):
        req = json.loads(body)
        lo, hi = req["start"], req["end"] + 1
        out = []
        for q in req["queries"]:
            series = defaultdict(dict)
            for metric, tags, ms, value in self.pts:
                if metric == q["metric"] and lo <= ms <= hi:
                    series[json.dumps(tags, sort_keys=True)][str(ms)] = value
            out += [{"metric": q["metric"], "tags": json.loads(t), "dps": d} for t, d in series.items()]
        return 200, json.dumps(out)


def test_sender_tries_every_body_up_to_five_times():
    sender = Sender(FlakyStore(fails=2), backoff=0.0)
    assert [(s.status, s.attempts) for s in sender.send("u", ["a", "b"])] == [(204, 3)] * 2
    reason = "refused " * 100
    dead = Sender(lambda url, body: (None, reason), backoff=0.0).send("u", [str(i) for i in range(20)])
    assert [(s.status, s.attempts, s.error) for s in dead] == [(None, 5, reason)] * 20


def test_sender_stores_every_body_after_an_outage():
    calls, stored = [], set()

    def recovering(url, body):
        calls.append(body)
        if len(calls) <= 15:
            return None, "refused"
        stored.add(body)
        return 204, ""

    bodies = [str(i) for i in range(1000)]
    assert all(s.status == 204 for s in Sender(recovering, backoff=0.0).send("u", bodies))
    assert stored == set(bodies)


def test_send_payloads_records_one_receipt_per_batch(spark, data_root):
    pts = points(spark, str(data_root / "sf0.001"))
    pts = pts.withColumn("metric", F.when(F.col("metric") == "sys.cpu.user", "bad").otherwise(F.col("metric")))
    payloads = write_payloads(pts, 20)
    receipts = remote.send_payloads(payloads, "http://store/api/put", FlakyStore(fails=2), backoff=0.0)
    rows = receipts.collect()
    assert len(rows) == payloads.count()
    assert len({r.batch_id for r in rows}) == len(rows)
    for r in rows:
        if r.metric == "bad":
            assert (r.status, r.attempts) == (400, 1)
        else:
            assert (r.status, r.attempts, r.error) == (204, 3, None)
    summary = write_summary(receipts).first()
    n_bad = pts.where(F.col("metric") == "bad").count()
    assert (summary.points, summary.success, summary.failed) == (pts.count(), pts.count() - n_bad, n_bad)
    failed = failed_batches(receipts).collect()
    assert {r.metric for r in failed} == ({"bad"} if n_bad else set())
    assert not any(r.retryable for r in failed)


def test_remote_read_fetches_each_point_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    pts = points(spark, data_dir)
    held = [(r.metric, r.tags, r.ms, r.value) for r in
            pts.select("metric", "tags", F.unix_millis("ts").alias("ms"), "value").collect()]
    fetched, report = remote_jobs.fetch_points(spark, data_dir, AnsweringStore(held))
    assert report.where(F.col("status") != 200).count() == 0
    distinct = pts.select("metric", "series_key", "ts").distinct().count()
    assert report.agg(F.sum("n_points")).first()[0] == distinct
    assert fetched.count() == distinct


def test_remote_read_returns_the_points(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    columns = ["metric", "tags", F.unix_millis("ts").alias("ms"), "value"]
    held = [tuple(r) for r in points(spark, data_dir).select(*columns).collect()]
    last = {(metric, json.dumps(tags, sort_keys=True), ms): value for metric, tags, ms, value in held}
    got = remote_jobs.remote_read(spark, data_dir, AnsweringStore(held)).select(*columns).collect()
    assert len(got) == len(last)
    assert {(r.metric, json.dumps(r.tags, sort_keys=True), r.ms): r.value for r in got} == last

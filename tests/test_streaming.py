"""Streaming ingest and streaming maxima: after a stop and a restart from
the checkpoint, the results equal the batch computation over all input."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from oracle_compare import diff_frames, spark_frame
from rows import T0, raw_rows, sample_rows
from tidemark.plans import stream_jobs
from tidemark.sources.points import POINT_COLUMNS, QUARANTINE_COLUMNS, quarantined_points, valid_points
from tidemark.sources.points import validate_points
from tidemark.streaming import downsample, ingest


def _land(spark, base, rows, n_files=4):
    """Write the rows as ``n_files`` files in received_at order."""
    df = raw_rows(spark, rows).orderBy("received_at", "request_id")
    data = df.collect()
    step = -(-len(data) // n_files)
    for k in range(n_files):
        part = data[k * step:(k + 1) * step]
        spark.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    return f"{base}/landing"


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def test_ingest_stream_survives_restart(spark, scratch):
    base = f"{scratch}/stream-ingest"
    landing = _land(spark, base, sample_rows())
    args = (spark, landing, f"{base}/store", f"{base}/quarantine", f"{base}/ckpt")
    for q in ingest.start_ingest(*args, files_per_batch=1, available_now=False, interval="1 second"):
        _stop_after_first_batch(q)
    for q in ingest.start_ingest(*args, files_per_batch=1):
        q.awaitTermination()
    raw = raw_rows(spark, sample_rows())
    want = valid_points(raw).select(*POINT_COLUMNS)
    got = ingest.stored_points(spark, f"{base}/store")
    assert diff_frames(spark_frame(got), spark_frame(want)) == ""
    rejected = quarantined_points(validate_points(raw)).select(*QUARANTINE_COLUMNS)
    assert diff_frames(spark_frame(ingest.quarantine(spark, f"{base}/quarantine")), spark_frame(rejected)) == ""


def test_rolling_maxima_include_late_points(spark, scratch):
    base = f"{scratch}/stream-maxima"
    landing = _land(spark, base, sample_rows())
    args = (spark, landing, f"{base}/out", f"{base}/ckpt")
    _stop_after_first_batch(downsample.start_rolling_maxima(*args, files_per_batch=1, available_now=False,
                                                            interval="1 second"))
    downsample.start_rolling_maxima(*args, files_per_batch=1).awaitTermination()
    got = downsample.rolling_maxima(spark, f"{base}/out")
    want = downsample.partial_maxima(valid_points(raw_rows(spark, sample_rows()))).select(*downsample.OUTPUT)
    assert diff_frames(spark_frame(got), spark_frame(want)) == ""
    # The late point (value 99, received two days later) lands in the first bucket.
    first = got.where((F.col("value") == 99.0)).count()
    assert first == 1


def test_final_maxima_are_written_once(spark, scratch):
    base = f"{scratch}/stream-final"
    landing = _land(spark, base, sample_rows())
    downsample.start_final_maxima(spark, landing, f"{base}/out", f"{base}/ckpt", lateness="1 minute",
                                  files_per_batch=1).awaitTermination()
    got = downsample.final_maxima(spark, f"{base}/out")
    keys = got.groupBy("metric", "series_key", "bucket").count()
    assert keys.where(F.col("count") > 1).count() == 0
    batch = downsample.partial_maxima(valid_points(raw_rows(spark, sample_rows())))
    # Every finalized bucket agrees with the batch result or misses only
    # points that came after the lateness allowance.
    joined = got.alias("g").join(batch.alias("b"), on=["metric", "series_key", "bucket"])
    assert joined.count() == got.count()
    assert joined.where(F.col("g.n_points") > F.col("b.n_points")).count() == 0


def test_a_point_dated_ahead_leaves_other_buckets_alone(spark, scratch):
    # Made up for the test: points on time, and one from a clock ten days ahead.
    s, tags = int(T0.timestamp()), [("host", "a")]
    on_time = [(i, "cpu", s + 10 * i, str(i), tags, T0 + dt.timedelta(seconds=10 * i + 1)) for i in range(240)]
    finalized = []
    for name, value in (("with", "7"), ("without", "not a number")):
        base = f"{scratch}/stream-ahead-{name}"
        landing = _land(spark, base, [*on_time, (999, "cpu", s + 864_000, value, tags, T0)])
        downsample.start_final_maxima(spark, landing, f"{base}/out", f"{base}/ckpt", lateness="1 minute",
                                      files_per_batch=1).awaitTermination()
        finalized.append(sorted(downsample.final_maxima(spark, f"{base}/out").collect()))
    assert finalized[0] == finalized[1]
    assert sum(r.n_points for r in finalized[0]) > 200
    base = f"{scratch}/stream-ahead-with"
    downsample.start_points_ahead(spark, f"{base}/landing", f"{base}/ahead", f"{base}/ckpt-ahead",
                                  lateness="1 minute").awaitTermination()
    assert [r.request_id for r in spark.read.parquet(f"{base}/ahead").collect()] == [999]


def test_table_lands_whole_and_in_order_of_arrival(spark, data_root):
    data_dir = str(data_root / "odd")
    landing, _ = stream_jobs.land_points(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/points.parquet")
    landed = spark.read.parquet(landing)
    assert landed.count() == raw.count()
    assert landed.exceptAll(raw.select(*landed.columns)).isEmpty()
    by_file = landed.groupBy(F.input_file_name().alias("f"), F.col("_metadata.file_modification_time").alias("at")).agg(
        F.min("received_at").alias("low"), F.max("received_at").alias("high")
    )
    files = by_file.where("low is not null").orderBy("at", "low").collect()
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))


def test_each_final_bucket_comes_once(spark, data_root):
    final = stream_jobs.streaming_downsample_watermark(spark, str(data_root / "odd"))
    assert final.groupBy("metric", "series_key", "bucket").count().where("count > 1").isEmpty()


def test_a_batch_leaves_few_files_per_metric_and_day(spark, scratch):
    s, base = int(T0.timestamp()), f"{scratch}/stream-files"
    rows = [(i, "cpu", s + i, str(i), [("host", str(i % 5))], T0 + dt.timedelta(seconds=i)) for i in range(60)]
    landing = _land(spark, base, rows, n_files=6)
    for q in ingest.start_ingest(spark, landing, f"{base}/store", f"{base}/quarantine", f"{base}/ckpt"):
        q.awaitTermination()
    stored = ingest.stored_points(spark, f"{base}/store")
    assert stored.count() == 60
    assert len(stored.inputFiles()) <= ingest.PIECES

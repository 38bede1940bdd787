"""Distributed writes to and reads from a remote time-series store.

Both run inside the executors with ``mapInPandas``: every task opens its own
connection per request and handles its share of batches or requests, so the
driver never sees the data.  Writes return one receipt per batch, reads
return one answer per request; both are ordinary DataFrames that the caller
writes to a table, which makes the side effects auditable and lets a failed
part be sent again.  A lost executor's task is re-run by Spark and re-sends
its batches; the store keeps one value per series and time, so a repeated
put changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.connector.http import Sender, UrlTransport

RECEIPT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

ANSWER_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def with_batch_ids(payloads: DataFrame) -> DataFrame:
    """A stable 64-bit id per (metric, series_key, batch), the same on every
    run, so receipts of a resend line up with the first attempt."""
    return payloads.withColumn("batch_id", F.xxhash64("metric", "series_key", "batch"))


def send_payloads(
    payloads: DataFrame,
    url: str,
    transport=None,
    max_attempts: int = 5,
    backoff: float = 0.05,
) -> DataFrame:
    """Post every payload (from ``write_payloads``) to ``url`` from the
    executors and return one receipt per batch: final status, attempts
    made, time sent and error text."""
    transport = transport or UrlTransport()
    rows = with_batch_ids(payloads).select("batch_id", "metric", "n_points", "payload")

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = Sender(transport, max_attempts=max_attempts, backoff=backoff)
        for frame in frames:
            out = []
            sent = sender.send(url, frame["payload"].tolist())
            for (batch_id, metric, n_points, _), s in zip(frame.itertuples(index=False, name=None), sent, strict=True):
                out.append((batch_id, metric, n_points, s.status, s.attempts,
                            pd.Timestamp.now(tz="UTC").tz_localize(None), s.error))
            yield pd.DataFrame(out, columns=[f.name for f in RECEIPT_SCHEMA.fields]).astype(
                {"status": "Int32", "attempts": "Int32", "n_points": "Int32"}
            )

    return rows.mapInPandas(post, RECEIPT_SCHEMA)


def even_slices(metrics: DataFrame, start: dt.datetime, end: dt.datetime, slice_seconds: int) -> DataFrame:
    """``[start, end)`` cut into slices of ``slice_seconds`` for every
    metric of ``metrics`` (a ``metric`` column, optionally ``tags``)."""
    start_ms, end_ms = int(start.timestamp() * 1000), int(end.timestamp() * 1000)
    width = slice_seconds * 1000
    tags = F.col("tags") if "tags" in metrics.columns else F.create_map().cast("map<string,string>")
    subs = metrics.select("metric", tags.alias("tags")).dropDuplicates(["metric"])
    lo = F.explode(F.sequence(F.lit(start_ms), F.lit(end_ms - 1), F.lit(width)))
    return subs.select("*", lo.alias("_lo")).select(
        "metric", "tags",
        F.timestamp_millis("_lo").alias("slice_start"),
        F.timestamp_millis(F.least(F.col("_lo") + width, F.lit(end_ms))).alias("slice_end"),
    )


def day_slices(points: DataFrame) -> DataFrame:
    """One slice per (metric, UTC day) that holds points: only days with
    data are asked for, however wide the overall time span is."""
    days = points.select("metric", F.to_date("ts").alias("_d")).distinct()
    start = F.to_timestamp("_d")
    return days.select(
        "metric", F.create_map().cast("map<string,string>").alias("tags"),
        start.alias("slice_start"), (start + F.expr("INTERVAL 1 DAY")).alias("slice_end"),
    )


def plan_reads(slices: DataFrame, aggregator: str = "none") -> DataFrame:
    """One request per (metric, tag filter, slice).

    Slices are half-open, ``[slice_start, slice_end)``; the request asks
    for ``[slice_start, slice_end - 1 ms]`` in epoch milliseconds, so
    neighbouring slices never return the same point.
    """
    lo, hi = F.unix_millis("slice_start"), F.unix_millis("slice_end") - 1
    query = F.struct(
        lo.alias("start"),
        hi.alias("end"),
        F.lit(True).alias("msResolution"),
        F.array(F.struct(F.lit(aggregator).alias("aggregator"), F.col("metric"), F.col("tags"))).alias("queries"),
    )
    return slices.select(
        F.xxhash64("metric", F.to_json("tags"), lo).alias("answer_id"),
        "metric", "slice_start", "slice_end",
        F.to_json(query).alias("request"),
    )


def fetch_answers(requests: DataFrame, url: str, transport=None, max_attempts: int = 5,
                  backoff: float = 0.05) -> DataFrame:
    """Post every planned request from the executors; one answer row each,
    in the shape of a stored query answer plus attempts and error."""
    transport = transport or UrlTransport()
    rows = requests.select("answer_id", "request")

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = Sender(transport, max_attempts=max_attempts, backoff=backoff)
        for frame in frames:
            out = []
            sent = sender.send(url, frame["request"].tolist())
            for (answer_id, request), s in zip(frame.itertuples(index=False, name=None), sent, strict=True):
                out.append((answer_id, request, s.status, pd.Timestamp.now(tz="UTC").tz_localize(None),
                            s.text if s.status is not None else None, s.attempts, s.error))
            yield pd.DataFrame(out, columns=[f.name for f in ANSWER_SCHEMA.fields]).astype(
                {"status": "Int32", "attempts": "Int32"}
            )

    return rows.mapInPandas(fetch, ANSWER_SCHEMA)


def trim_to_slices(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep each fetched point only if it lies in its request's half-open
    slice, so a store that answers a little beyond the asked range cannot
    make a point appear twice."""
    bounds = requests.select("answer_id", "slice_start", "slice_end")
    joined = points.join(bounds, on="answer_id")
    return joined.where((F.col("ts") >= F.col("slice_start")) & (F.col("ts") < F.col("slice_end"))).drop(
        "slice_start", "slice_end"
    )


def request_body(queries: Sequence[dict], start_ms: int, end_ms: int) -> str:
    """JSON body of one query request (for callers building requests by hand)."""
    return json.dumps({"start": start_ms, "end": end_ms, "msResolution": True, "queries": list(queries)})

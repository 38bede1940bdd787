"""Jobs that talk to a remote time-series store over HTTP.

The store's base URL comes from the session setting ``spark.tidemark.store.url``
(default ``http://127.0.0.1:4242``).  Every job runs its requests in the
executors, writes what came back (receipts or answers) to a table in the
shared folder, and returns points or a report read from there, so a lost task
re-runs without the driver holding any of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connector import remote
from tidemark.connector.receipts import write_summary
from tidemark.context import new_table_path
from tidemark.operators.payloads import write_payloads
from tidemark.plans.tables import points, read_table
from tidemark.sources import wide_csv
from tidemark.sources.answers import decode_query_answers
from tidemark.sources.store import staged
from tidemark.functions.tags import series_key as key_of

DEFAULT_URL = "http://127.0.0.1:4242"
BATCH_SIZE = 20
READ_SLICE_SECONDS = 86_400

log = logging.getLogger(__name__)


def store_url(spark: SparkSession) -> str:
    return spark.conf.get("spark.tidemark.store.url", DEFAULT_URL).rstrip("/")


def _send(spark: SparkSession, pts: DataFrame, transport=None) -> DataFrame:
    """Cut points into payloads, post them, and keep the receipts in a table."""
    # Batches are numbered by counts of the points they hold, so these are read twice.
    payloads = write_payloads(staged(pts.select("metric", "series_key", "ts", "value")), BATCH_SIZE)
    receipts = remote.send_payloads(payloads, f"{store_url(spark)}/api/put", transport)
    path = new_table_path(spark, "receipts")
    receipts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remote_write(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """Every valid point posted to the store in batches of at most 20 points
    of one series; one receipt per batch."""
    return _send(spark, points(spark, data_dir), transport)


def load_csv_to_remote_store(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """Wide CSV files turned into points and posted in batches of 20;
    returns points sent, stored and failed."""
    staged = wide_csv.wide_to_points(read_table(spark, data_dir, "csv_lines"))
    tags = F.create_map(F.lit("series"), F.col("series"))
    pts = staged.select("metric", "ts", "value", tags.alias("tags"), key_of(tags).alias("series_key"))
    return write_summary(_send(spark, pts, transport))


def fetch_points(spark: SparkSession, data_dir: str, transport=None) -> tuple[DataFrame, DataFrame]:
    """Fetch every metric of the point table back from the store, one request
    per metric and day that holds points.

    Returns two tables kept in the shared folder: the points, and a report of
    each request's slice, status, attempts and the points it brought.
    """
    requests = remote.plan_reads(remote.day_slices(points(spark, data_dir)))
    base = new_table_path(spark, "remote-read")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("errorifexists").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    answers = kept(remote.fetch_answers(requests, f"{store_url(spark)}/api/query", transport), "answers")
    fetched = kept(
        remote.trim_to_slices(decode_query_answers(answers), requests).select(
            "metric", "ts", "value", F.from_json("series_key", "map<string,string>").alias("tags"), "series_key", "answer_id"
        ),
        "points",
    )
    counts = fetched.groupBy("answer_id").agg(F.count(F.lit(1)).alias("n_points"))
    report = kept(
        requests.join(answers.select("answer_id", "status", "attempts", "error"), on="answer_id")
        .join(counts, on="answer_id", how="left")
        .select("answer_id", "metric", "slice_start", "slice_end", "status", "attempts", "error",
                F.coalesce("n_points", F.lit(0)).alias("n_points")),
        "report",
    )
    failed = report.where(~F.coalesce(F.col("status").between(200, 299), F.lit(False))).count()
    if failed:
        log.warning("%d requests brought no points; %s/report tells why", failed, base)
    return fetched, report


def remote_read(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """The points that the store holds of every metric and day of the point
    table, each with the ``answer_id`` of its request."""
    return fetch_points(spark, data_dir, transport)[0]

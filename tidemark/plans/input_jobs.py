"""Jobs over the other inputs: event tables, bulk uploads, wide CSV lines,
fetched answers and write receipts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connector import receipts
from tidemark.context import new_table_path
from tidemark.operators.downsample import calendar_report, downsample
from tidemark.operators.filters import tag_filter, time_range
from tidemark.operators.seasons import seasonally_adjusted
from tidemark.plans.tables import read_table
from tidemark.sources import answers, store, uploads, wide_csv
from tidemark.sources.events import events_between
from tidemark.sources.events import events_to_points as events_to_points_op
from tidemark.functions.epochs import utc_date
from tidemark.functions.tags import series_key as key_of

UTC = dt.timezone.utc


def events_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table as points: event type as metric, user and shard tags."""
    return events_to_points_op(read_table(spark, data_dir, "events"))


def daily_peak_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest purchase per user and day, summed per shard for shards 0 and
    1 over two weeks."""
    start, end = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 15, tzinfo=UTC)
    events = events_between(read_table(spark, data_dir, "events"), start, end)
    pts = events_to_points_op(events).where(F.col("metric") == "purchase")
    pts = tag_filter(time_range(pts, start, end), {"shard": "0|1"})
    daily = downsample(pts, "1d", "max")
    return daily.groupBy(F.col("tags")["shard"].alias("shard"), F.col("bucket").alias("day")).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_users")
    )


def _checked_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_reason(uploads.distinct_uploads(read_table(spark, data_dir, "series_uploads")))


def ingest_uploads(spark: SparkSession, data_dir: str, store_path: str, quarantine_path: str, staging_path: str) -> DataFrame:
    """Validate bulk uploads, stage their points once, append them to the
    point store and the rejected uploads to a quarantine table.  Returns the
    staged points."""
    checked = _checked_uploads(spark, data_dir)
    uploads.upload_points(checked).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    store.write_points(uploads.upload_points_for_store(staged), store_path, mode="append")
    uploads.rejected_uploads(checked).write.mode("append").parquet(quarantine_path)
    return staged


def ingest_series_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the accepted bulk uploads, one per value position."""
    base = new_table_path(spark, "uploads")
    staged = ingest_uploads(spark, data_dir, f"{base}/store", f"{base}/quarantine", f"{base}/staged")
    return staged.select("upload_id", "pos", "metric", "series_key", "ts", "value")


def quarantine_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bulk uploads with the first rule each breaks."""
    return uploads.rejected_uploads(_checked_uploads(spark, data_dir))


def ingest_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the wide CSV files, staged once and appended to the store
    under metric = data set name and tag series = column name."""
    base = new_table_path(spark, "wide-csv")
    pts = wide_csv.wide_to_points(read_table(spark, data_dir, "csv_lines"))
    pts.write.mode("errorifexists").parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    tags = F.create_map(F.lit("series"), F.col("series"))
    store.write_points(staged.select(
        "metric", "ts", "value", tags.alias("tags"), key_of(tags).alias("series_key"),
        utc_date(F.col("ts")).alias("day"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"),
    ), f"{base}/store")
    return staged.select("metric", "series", "line_no", "column_no", "ts", "value")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every column of every wide CSV file."""
    return wide_csv.column_types(read_table(spark, data_dir, "csv_lines"))


def period_label_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period label of the wide CSV files with its period and start."""
    return wide_csv.period_labels(read_table(spark, data_dir, "csv_lines"))


def downsample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide CSV series averaged per calendar quarter and year."""
    pts = wide_csv.wide_to_points(read_table(spark, data_dir, "csv_lines")).withColumnRenamed("series", "series")
    parts = []
    for unit in ("quarter", "year"):
        parts.append(
            downsample(pts, unit, "avg", keys=("metric", "series"), carry_tags=False)
            .withColumn("unit", F.lit(unit))
        )
    out = parts[0].unionByName(parts[1])
    return out.select("metric", "series", "unit", "bucket", "value", "n_points")


def calendar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide CSV series per month, quarter and year, with every period of the
    file present, so that missing ones show."""
    pts = wide_csv.wide_to_points(read_table(spark, data_dir, "csv_lines"))
    return calendar_report(pts, keys=("metric", "series"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide CSV series split into trend and season, and seasonally adjusted."""
    pts = wide_csv.wide_to_points(read_table(spark, data_dir, "csv_lines"))
    return seasonally_adjusted(pts, ("metric", "column_no", "series")).select(
        "metric", "column_no", "series", "ts", "value", "trend", "season", "adjusted"
    )


def decode_query_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the decodable query-endpoint answers."""
    return answers.decode_query_answers(read_table(spark, data_dir, "query_answers")).select(
        "answer_id", "series_no", "metric", "series_key", "ts", "value"
    )


def answer_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary appended to each decodable query answer."""
    return answers.stats_summaries(read_table(spark, data_dir, "query_answers"))


def merge_fetched_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded answers combined per identical request, refetches counted once."""
    return answers.merge_slices(read_table(spark, data_dir, "query_answers"))


def decode_expression_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per output, time row and series of the expression answers."""
    return answers.decode_expression_answers(read_table(spark, data_dir, "expression_answers"))


def collapse_expression_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expression output's series added up per time row."""
    decoded = answers.decode_expression_answers(read_table(spark, data_dir, "expression_answers"))
    return answers.collapse_expression_rows(decoded).select(
        "answer_id", "output_id", "row_no", "ts", "value", "n_series"
    )


def undecodable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of either endpoint that cannot be decoded, with the reason."""
    return answers.undecodable(
        read_table(spark, data_dir, "query_answers"), read_table(spark, data_dir, "expression_answers")
    )


def remote_write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points sent, stored and failed by a distributed write."""
    return receipts.write_summary(read_table(spark, data_dir, "put_receipts"))


def failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches to send again, with whether a retry can help."""
    return receipts.failed_batches(read_table(spark, data_dir, "put_receipts"))

"""Receipts of write batches: final outcome per batch, summary, retries.

A batch may have several receipts (it was sent again, or a receipt was
recorded twice).  Its final receipt is the latest by ``sent_at``; among
receipts tied at that time the batch counts as stored if any is a 2xx.  Both
facts come out of one aggregation, ``max(struct(sent_at, ok, ...))``, which
Spark computes partially in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_success(status: Column) -> Column:
    """Only 2xx statuses mean stored; 300, other statuses and NULL fail."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def final_outcomes(receipts: DataFrame) -> DataFrame:
    """One row per batch: final receipt fields and whether it was stored."""
    latest_ok = F.max(F.struct(F.col("sent_at"), is_success(F.col("status")).alias("ok")))
    latest = F.max(F.struct(
        F.col("sent_at"), F.col("attempts"), F.col("status"), F.col("error"),
        F.col("metric"), F.col("n_points"),
    ))
    return receipts.groupBy("batch_id").agg(latest_ok.alias("_o"), latest.alias("_r")).select(
        "batch_id",
        F.col("_o.ok").alias("stored"),
        F.col("_r.metric").alias("metric"),
        F.col("_r.n_points").alias("n_points"),
        F.col("_r.status").alias("status"),
        F.col("_r.attempts").alias("attempts"),
        F.col("_r.sent_at").alias("sent_at"),
        F.col("_r.error").alias("error"),
    )


def write_summary(receipts: DataFrame) -> DataFrame:
    """Points sent, stored and failed, and the same counts in batches.
    One row; empty input gives zeros; success + failed = points."""
    outcomes = final_outcomes(receipts)
    n = F.col("n_points").cast("long")
    summary = outcomes.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum(F.when(F.col("stored"), n).otherwise(0)), F.lit(0)).cast("long").alias("success"),
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.coalesce(F.sum(F.col("stored").cast("long")), F.lit(0)).cast("long").alias("batches_ok"),
    )
    return summary.select(
        "points", "success", (F.col("points") - F.col("success")).alias("failed"),
        "batches", "batches_ok", (F.col("batches") - F.col("batches_ok")).alias("batches_failed"),
    )


def failed_batches(receipts: DataFrame) -> DataFrame:
    """Batches whose final outcome is a failure, ready to be sent again.
    ``retryable`` is true for no answer (NULL) or a 5xx status."""
    outcomes = final_outcomes(receipts).where(~F.col("stored"))
    status = F.col("status")
    return outcomes.select(
        "batch_id", "metric", "n_points", "status", "attempts", "sent_at", "error",
        (status.isNull() | status.between(500, 599)).alias("retryable"),
    )

"""Series as a feature matrix for MLlib, and a learned analysis over it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import shared_dir
from tidemark.functions.timerange import interval_millis
from tidemark.operators.downsample import downsample

DAY_MILLIS = 86_400_000
#: What tells how busy a host is.
HOST_METRICS = ("sys.cpu.user", "sys.mem.used", "sys.load.1m")
#: The most that a value or a change counts in the forecast, so that single wild
#: values don't decide it.
FAR = 5.0


def feature_matrix(points: DataFrame, interval: str = "1h", aggregator: str = "avg",
                   every_bucket: bool = True) -> DataFrame:
    """One row per bucket from the first to the last bucket of any series
    (or, with ``every_bucket=False``, per bucket where some series has a
    value, so a stray far-off point cannot stretch the grid):
    ``features[i]`` is series i's downsampled value there (NaN when it has
    none), ``names[i]`` is 'metric series_key'.  Series are numbered in
    ascending (metric, series_key) order.

    The column set is derived in Spark: the distinct series (one row each)
    are numbered with a window over that small table, and every bucket row
    carries the names array from the same one-row summary that generates the
    buckets, so nothing passes through the Spark driver.
    """
    width = interval_millis(interval)
    down = downsample(points, interval, aggregator, carry_tags=False)
    series = down.groupBy("metric", "series_key").agg(
        F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi")
    )
    numbered = series.withColumn(
        "_idx", (F.row_number().over(Window.orderBy("metric", "series_key")) - 1).cast("int")
    )
    summary = numbered.agg(
        F.array_sort(F.collect_list(F.struct("_idx", F.concat_ws(" ", "metric", "series_key").alias("n")))).alias("_names"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    names = F.transform("_names", lambda x: x["n"]).alias("names")
    cells = down.join(numbered.select("metric", "series_key", "_idx"), on=["metric", "series_key"])
    per_ts = cells.groupBy(F.col("bucket").alias("ts")).agg(
        F.map_from_entries(F.collect_list(F.struct("_idx", "value"))).alias("_cells")
    )
    if every_bucket:
        hours = summary.where(F.col("_lo").isNotNull()).select(
            F.explode(F.sequence(F.unix_millis("_lo"), F.unix_millis("_hi"), F.lit(width))).alias("_ms"), names,
        ).select(F.timestamp_millis("_ms").alias("ts"), "names")
        joined = hours.join(per_ts, on="ts", how="left")
    else:
        # The names row (one row, as wide as the matrix) goes to every task.
        one = F.broadcast(summary.select(names, F.lit(0).alias("_k")))
        joined = per_ts.withColumn("_k", F.lit(0)).join(one, on="_k").drop("_k")
    features = F.transform(
        F.sequence(F.lit(0), F.size("names") - 1),
        lambda i: F.coalesce(F.col("_cells")[i], F.lit(float("nan"))),
    )
    return joined.select("ts", features.alias("features"), "names")


def series_buckets(points: DataFrame, interval: str = "1h") -> DataFrame:
    """One row per series and bucket with points: its average ``now``, and
    those of the ``next`` bucket, the one ``before`` and the one a day before
    the next (``day``), NULL where there is none; ``host`` is the series' host.

    Every average is dealt to the rows that need it and gathered by one
    aggregation, so no task has to hold a series.
    """
    width = interval_millis(interval)
    shifts = {"now": 0, "next": -width, "before": width, "day": max(DAY_MILLIS - width, 0)}
    down = downsample(points, interval, "avg").withColumn("_ms", F.unix_millis("bucket"))
    dealt = down.select(
        "metric", "series_key", F.col("tags")["host"].alias("host"), "value",
        F.explode(F.array(*[
            F.struct((F.col("_ms") + shift).alias("ms"), F.lit(name).alias("name")) for name, shift in shifts.items()
        ])).alias("_to"),
    )
    return dealt.groupBy("metric", "series_key", "host", F.col("_to.ms").alias("ms")).agg(
        *[F.max(F.when(F.col("_to.name") == name, F.col("value"))).alias(name) for name in shifts],
    ).where(F.col("now").isNotNull())


def forecast_series(
    points: DataFrame, interval: str = "1h", train_fraction: float = 0.8, reg_param: float = 0.01
) -> DataFrame:
    """Forecast the next bucket of every series from each of its buckets, with
    one linear regression for all series.

    The features are the series' own values (now, one bucket before, a day
    before the next), the time of day and the CPU, memory and load of its
    host.  The model learns the change to the next bucket, relative to the
    series' usual changes, so series of any unit share it.  The more a series
    changes in a bucket compared with its range, the more it tends back to its
    median; a counter hardly does.  So a value counts by its distance from the
    median times that ratio, and at most FAR.  Medians and quartiles come from
    the training buckets only, and a missing value counts as the median.  A
    series that is new or hardly varies there is forecast to keep its value.

    ``split`` is 'train' for the earliest ``train_fraction`` of the buckets
    whose next value is known, 'test' for the others, and 'open' where the
    next value is not known (``actual`` is NULL).  ``naive`` is the current
    value, the persistence forecast that the model has to beat.
    """
    width = interval_millis(interval)
    shared_dir(points.sparkSession)
    # The split point, the quartiles, the fit and the scoring all read these rows.
    rows = series_buckets(points, interval).checkpoint()
    cut = rows.where(F.col("next").isNotNull()).approxQuantile("ms", [train_fraction], 0.001)
    trained = F.col("ms") <= (cut[0] if cut else 0)
    scales = rows.where(trained).groupBy("metric", "series_key").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(name) for name, x in
          (("_levels", F.col("now")), ("_steps", F.col("next") - F.col("now")))]
    )
    level, step = (F.col(c)[2] - F.col(c)[0] for c in ("_levels", "_steps"))
    varies = (level > 0) & (level < float("inf")) & (step > 0) & (step < float("inf"))
    scaled = (
        rows.join(scales, on=["metric", "series_key"], how="left")
        .withColumn("_level", F.when(varies, level)).withColumn("_step", F.when(varies, step))
    )

    def near(x: Column) -> Column:
        return F.when(x.isNotNull(), F.greatest(F.lit(-FAR), F.least(F.lit(FAR), x)))

    def relative(name: str) -> Column:
        return F.coalesce(near((F.col(name) - F.col("_levels")[1]) / F.col("_level") * (F.col("_step") / F.col("_level"))), F.lit(0.0))

    hosts = scaled.where(F.col("host").isNotNull() & F.col("metric").isin(*HOST_METRICS)).groupBy("host", "ms").agg(
        *[F.avg(F.when(F.col("metric") == m, relative("now"))).alias(f"_host{i}") for i, m in enumerate(HOST_METRICS)]
    )
    angle = (F.col("ms") + width) % DAY_MILLIS * (2 * math.pi / DAY_MILLIS)
    features = F.array(
        *[relative(name) for name in ("now", "before", "day")],
        *[f(angle * k) for k in (1, 2) for f in (F.sin, F.cos)],
        *[F.coalesce(f"_host{i}", F.lit(0.0)) for i in range(len(HOST_METRICS))],
    )
    ready = scaled.join(hosts, on=["host", "ms"], how="left").select(
        "metric", "series_key", F.timestamp_millis("ms").alias("ts"),
        F.when(F.col("next").isNull(), "open").when(trained, "train").otherwise("test").alias("split"),
        F.col("next").alias("actual"), F.col("now").alias("naive"), "_step", F.col("_steps")[1].alias("_drift"),
        array_to_vector(features).alias("x"), near((F.col("next") - F.col("now") - F.col("_steps")[1]) / F.col("_step")).alias("_change"),
    )
    lessons = ready.where((F.col("split") == "train") & F.col("_change").isNotNull())
    if lessons.isEmpty():
        change = F.lit(0.0)
    else:
        model = LinearRegression(featuresCol="x", labelCol="_change", regParam=reg_param).fit(lessons)
        ready, change = model.transform(ready), F.col("prediction")
    predicted = F.col("naive") + F.coalesce(F.col("_drift") + change * F.col("_step"), F.lit(0.0))
    return ready.select("metric", "series_key", "ts", "split", "actual", predicted.alias("predicted"), "naive")


def forecast_errors(forecasts: DataFrame, keys: Sequence[str] = ("split",)) -> DataFrame:
    """Root mean squared error of the model and of the persistence forecast,
    per split, or per ``keys``."""
    return forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((F.col("naive") - F.col("actual")) ** 2)).alias("rmse_naive"),
    )

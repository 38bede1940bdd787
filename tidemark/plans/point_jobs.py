"""Jobs over the collector points: profiles, downsampling, aggregation
across series, rates, alignment, lookups and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import kept, new_table_path
from tidemark.functions import epochs
from tidemark.functions.tags import project_tags
from tidemark.functions.tags import series_key as key_of
from tidemark.functions.values import parse_number, trim_space
from tidemark.operators import catalog, gaps, levels, profiles, sketches
from tidemark.operators.aggregate import aggregate_across
from tidemark.operators.downsample import downsample as downsample_op
from tidemark.operators.downsample import fill_buckets, first_last
from tidemark.operators.features import feature_matrix as feature_matrix_op
from tidemark.operators.features import forecast_series
from tidemark.operators.filters import tag_filter as tag_filter_op
from tidemark.operators.interpolate import linear_aggregate
from tidemark.operators.payloads import series_json, write_json_lines, write_payloads
from tidemark.operators.series import assemble, growth, rate as rate_op, resolve_duplicates, upsert
from tidemark.plans.tables import points, raw_points
from tidemark.sources.points import normalize_points, tag_order, validate_points

UTC = dt.timezone.utc


def at(year: int, month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def aggregate_across_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU user time of all series combined per timestamp over one day, with
    every basic aggregator: sum, min, max, avg, count and dev."""
    pts = points(spark, data_dir, "sys.cpu.user", at(2024, 3, 6), at(2024, 3, 7))
    out = aggregate_across(pts, ["sum", "min", "max", "avg", "count", "dev"])
    return out.select("ts", "sum", "min", "max", "avg", "count", "dev")


def aggregate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles across all series at each timestamp."""
    pts = points(spark, data_dir, "app.http.latency_ms")
    return sketches.percentiles(pts, ["ts"], {"median": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99})


def group_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free memory summed per (dc, env) group at each timestamp."""
    pts = tag_filter_op(points(spark, data_dir, "sys.mem.free"), {"dc": "*", "env": "*"})
    out = pts.groupBy(F.col("tags")["dc"].alias("dc"), F.col("tags")["env"].alias("env"), "ts").agg(
        F.sum("value").alias("value"), F.count_distinct("series_key").alias("n_series")
    )
    return out


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly maximum latency per series."""
    out = downsample_op(points(spark, data_dir, "app.http.latency_ms"), "1h", "max", carry_tags=False)
    return out.select("metric", "series_key", "bucket", "value", "n_points")


def downsample_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last disk read counter per series and 15 minutes."""
    return first_last(points(spark, data_dir, "sys.disk.read_bytes"), "15m")


def fill_empty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error sums for one day, every hour present, zero when empty."""
    start, end = at(2024, 3, 15), at(2024, 3, 16)
    pts = points(spark, data_dir, "app.http.errors", start, end)
    down = downsample_op(pts, "1h", "sum", carry_tags=False)
    return fill_buckets(down, "1h", start, end, policy="zero")


def assemble_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature series as parallel time-ordered lists."""
    out = assemble(points(spark, data_dir, "env.temp.celsius"))
    return out.select("metric", "series_key", "tags", "timestamps", "values", F.col("n_points").cast("int"))


def resolve_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per series and time, averaging points that share it."""
    out = resolve_duplicates(points(spark, data_dir), with_stats=True)
    return out.select("metric", "series_key", "ts", "value", "n", "spread")


def linear_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPS charge summed per data center over half a day, each series
    interpolated linearly at the other series' times."""
    pts = points(spark, data_dir, "power.ups.charge_pct", at(2024, 3, 18), at(2024, 3, 18, 12))
    pts = tag_filter_op(pts, {"dc": "*"}).withColumn("dc", F.col("tags")["dc"])
    return linear_aggregate(pts, ["dc"])


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound bytes per second over a week: each series by itself, and sum,
    average and peak of every data center, with each series interpolated
    between its own times.  The peak needs every contribution, so sum and
    average are taken from these too."""
    start, end = at(2024, 3, 4), at(2024, 3, 11)
    pts = tag_filter_op(points(spark, data_dir, "sys.net.bytes_in", start, end), {"dc": "*"})
    rates = kept(rate_op(pts).withColumnRenamed("rate", "value"))
    single = aggregate_across(rates, "none", count_series=True).withColumn("aggregator", F.lit("none"))
    grouped = rates.withColumn("group_key", key_of(project_tags(F.col("tags"), ["dc"])))
    names = ["sum", "avg", "max"]
    together = linear_aggregate(grouped, ["group_key"], names).unpivot(
        ["group_key", "ts", "n_series"], names, "aggregator", "value"
    )
    columns = ["aggregator", "group_key", "ts", "value", "n_series"]
    return single.select(*columns).unionByName(together.select(*columns))


def daily_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes received and sent per data center and day, from counters that
    grow and sometimes restart."""
    pts = tag_filter_op(points(spark, data_dir, ["sys.net.bytes_in", "sys.net.bytes_out"]), {"dc": "*"})
    grown = growth(kept(upsert(pts)))
    return grown.groupBy(F.col("tags")["dc"].alias("dc"), "metric", epochs.utc_date(F.col("ts")).alias("day")).agg(
        F.sum("grown").alias("bytes"), F.count_if("restarted").alias("resets")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a series was silent for over three times its usual
    reporting interval."""
    return gaps.reporting_gaps(points(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a series was far from its usual level at that hour of the
    day."""
    return levels.unusual_hours(points(spark, data_dir))


def correlated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the hourly levels of every two metrics of a host go together."""
    pts = points(spark, data_dir).withColumn("host", F.col("tags")["host"])
    return levels.correlated_metrics(pts, "host")


def host_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with their average CPU load per hour of the day, in four groups of
    similar shape."""
    pts = points(spark, data_dir, "sys.cpu.user").withColumn("host", F.col("tags")["host"])
    return profiles.clustered(profiles.daily_profiles(pts.where(F.col("host").isNotNull())))


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: points, series, time span and value range."""
    return catalog.metric_statistics(points(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored series with its tags, points and time span."""
    return catalog.series_catalog(points(spark, data_dir))


def suggest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric names starting with 'sys.'."""
    return catalog.suggest(points(spark, data_dir), "metrics", "sys.", 9999)


def suggest_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tag keys."""
    return catalog.suggest(points(spark, data_dir), "tagk", "", 9999)


def suggest_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five tag values starting with 'edge-'."""
    return catalog.suggest(points(spark, data_dir), "tagv", "edge-", 5)


def value_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw value text with its parsed number, if any."""
    raw = raw_points(spark, data_dir).where(F.col("value").isNotNull())
    counted = raw.groupBy(F.col("value").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    number = parse_number(F.col("raw"))
    return counted.select(
        "raw", trim_space(F.col("raw")).alias("trimmed"), number.alias("number"),
        number.isNotNull().alias("valid"), "n_rows",
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw epoch with its unit and UTC time."""
    raw = raw_points(spark, data_dir).where(F.col("ts").isNotNull())
    counted = raw.groupBy(F.col("ts").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "raw", epochs.epoch_unit(F.col("raw")).alias("unit"), epochs.epoch_to_timestamp(F.col("raw")).alias("ts_utc"), "n_rows"
    )


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: points and the number of distinct tag orders seen."""
    checked = validate_points(raw_points(spark, data_dir)).withColumn("_order", tag_order(F.col("tags")))
    keyed = normalize_points(checked, extra=("_order",))
    return keyed.groupBy("metric", "series_key").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("_order").cast("int").alias("n_orders")
    )


def rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second request rate of every series."""
    return rate_op(points(spark, data_dir, "app.http.requests")).select("metric", "series_key", "ts", "rate")


def relative_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points of the last 36 hours before a fixed 'now'."""
    pts = points(spark, data_dir, "sys.load.1m", "36h-ago", "now", now=at(2024, 3, 29))
    return pts.select("metric", "series_key", "ts", "value")


def tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of host edge-gw-01 in prod, with their point counts."""
    pts = tag_filter_op(points(spark, data_dir), {"host": "edge-gw-01", "env": "prod"})
    return pts.groupBy("metric", "series_key").agg(F.count(F.lit(1)).alias("n_points"))


def literal_or_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used-memory series in dc ams1 or fra2, env prod, any host."""
    filters = {"dc": "ams1|fra2", "env": ["prod"], "host": "*"}
    pts = tag_filter_op(points(spark, data_dir, "sys.mem.used"), filters)
    return pts.groupBy("metric", "series_key").agg(
        F.first(key_of(project_tags(F.col("tags"), filters))).alias("group_key"),
        F.count(F.lit(1)).alias("n_points"),
    )


def hourly_dc_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly average power per host, summed per data center."""
    pts = tag_filter_op(points(spark, data_dir, "power.draw.watts"), {"dc": "*"})
    down = downsample_op(pts, "1h", "avg")
    return down.groupBy(F.col("tags")["dc"].alias("dc"), "bucket").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_series")
    )


def approx_percentile_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly 95th percentile of every latency series."""
    return sketches.bucket_percentile(points(spark, data_dir, "app.http.latency_ms"), 0.95, "1h")


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct series per metric and day."""
    return sketches.series_count_per_day(points(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feature matrix of the CPU, memory and load series of the
    busiest gateway."""
    pts = points(spark, data_dir, ["sys.cpu.user", "sys.mem.used", "sys.load.1m"])
    pts = tag_filter_op(pts, {"host": "edge-gw-01"})
    return feature_matrix_op(pts, "1h", "avg")


def learned_series_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecasts of every series from each of its hours, by one
    linear regression trained on the earlier 80% of hours; each hour gives the
    actual, predicted and persistence values and whether it was trained on or
    held out."""
    return forecast_series(points(spark, data_dir), "1h")


def build_write_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series cut into write payloads of at most 20 points."""
    return write_payloads(points(spark, data_dir), 20)


def export_series_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One day of every series as JSON lines, written as text files under
    ``out_dir`` (a fresh folder in the shared folder by default) and read
    back with their metadata."""
    pts = points(spark, data_dir, None, at(2024, 3, 10), at(2024, 3, 11))
    series = series_json(pts)
    path = out_dir or new_table_path(spark, "series-json")
    staged = path + "/_lines"
    series.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    write_json_lines(written, path + "/json")
    return written

"""Hosts by the shape of their day: hourly profiles and their clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import kept

HOURS = 24


def daily_profiles(points: DataFrame, key: str = "host") -> DataFrame:
    """``(key, profile)``: the average value in every hour of the day (UTC), over
    all days; an hour without points takes the mean of the other hours."""
    hour = (F.floor(F.unix_millis("ts") / 3_600_000) % HOURS).cast("int")
    levels = points.groupBy(key, hour.alias("hour")).agg(F.avg("value").alias("level"))
    columns = [F.max(F.when(F.col("hour") == h, F.col("level"))).alias(f"_{h}") for h in range(HOURS)]
    return levels.groupBy(key).agg(F.avg("level").alias("_mean"), *columns).select(
        key, F.array(*(F.coalesce(f"_{h}", "_mean") for h in range(HOURS))).alias("profile")
    )


def _distance(profile: Column, center: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, center)), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centers: list[list[float]]) -> Column:
    """Distance to the nearest center and its number."""
    return F.least(*(
        F.struct(_distance(F.col("profile"), c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centers)
    )) if len(centers) > 1 else F.struct(_distance(F.col("profile"), centers[0]).alias("distance"), F.lit(0).alias("cluster"))


def _topped_up(profiles: DataFrame, centers: list[list[float]], clusters: int) -> list[list[float]]:
    """Up to ``clusters`` centers: what is missing are the profiles furthest
    from all others, as long as any lies off the centers."""
    while len(centers) < clusters:
        far = profiles.select("profile", _nearest(centers)["distance"].alias("d")).agg(F.max(F.struct("d", "profile")).alias("far")).first().far
        # The mean of equal profiles differs from them by rounding.
        if far.d <= 1e-12 * max(map(abs, far.profile)):
            break
        centers = [*centers, list(far.profile)]
    return centers


def clustered(profiles: DataFrame, clusters: int = 4, tolerance: float = 0.005, seed: int = 7) -> DataFrame:
    """``profiles`` with their ``cluster``, from 0.

    K-means gives first centers.  Then every profile goes to its nearest one and
    the centers move to the mean of theirs, until none is nearer to another
    center than to its own by more than ``tolerance``.  So the result holds for the
    final means, no cluster is empty, and equal profiles share one.  With fewer distinct
    profiles than ``clusters``, each has its own.  Only the centers pass through the
    driver.
    """
    profiles = kept(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    centers = [c.tolist() for c in KMeans(k=clusters, seed=seed).fit(vectors).clusterCenters()] if clusters > 1 else [list(profiles.first().profile)]
    while True:
        assigned = profiles.withColumn("cluster", _nearest(centers)["cluster"])
        means = assigned.groupBy("cluster").agg(F.array(*(F.avg(F.col("profile")[h]) for h in range(HOURS))).alias("mean"))
        found = {r.cluster: list(r.mean) for r in means.collect()}
        moved = _topped_up(profiles, list(found.values()), clusters)
        if len(moved) == len(found) == len(centers):
            moved = [found[i] for i in range(len(centers))]
            own = F.element_at(F.array(*(_distance(F.col("profile"), c) for c in moved)), F.col("cluster") + 1)
            if assigned.where(own > (1 + tolerance) * _nearest(moved)["distance"] + 1e-12).isEmpty():
                return assigned
        centers = moved

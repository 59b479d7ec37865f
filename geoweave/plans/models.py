"""Learned jobs: filling missing temperatures and clustering restaurant locations.

Temperature model. A reading is predicted from training readings near it in
place and time, taking the most specific estimate available:

1. its station's training readings within three days of its date, then the
   station's mean over all its training readings;
2. training readings in the same cell, then the precision-3 and precision-2
   region, within three days;
3. the precision-2 region's mean, then the overall training mean.

The mobile reporter has no fixed place, so its identity says nothing about
temperature; its readings take the season mean of their precision-2 region,
which measured best on held-out rows.

Station means come from windows over each station's readings. All means of cells and regions
come from one table of sums per (cell, day), which only the readings to be predicted are
joined with. A fixed 10% of
labelled rows (chosen by a hash of the reading key, before training) is held
out and never fitted on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geoweave.functions.geohash import with_geohash
from geoweave.plans.weather import MOBILE_STATION, latest_temperatures
from geoweave.session import stored

HOLDOUT_BUCKETS = 10
WINDOW_DAYS = 3
NO_DAY = -1_000_000  # of readings whose date is none; far from all others
PREDICTION_RANGE_C = (-60.0, 60.0)
KEY = ["station", "wthr_date", "lat", "lng"]


def holdout_flag(buckets: int = HOLDOUT_BUCKETS):
    """True for a fixed 1/buckets share of readings, decided by their key alone."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in KEY]), F.lit(buckets)) == 0


def _prepared(obs: DataFrame) -> DataFrame:
    fixed = F.when(F.col("station") != MOBILE_STATION, F.col("station"))
    day = F.coalesce(F.unix_date(F.try_to_date("wthr_date", "yyyy-MM-dd")), F.lit(NO_DAY))
    placed = with_geohash(latest_temperatures(obs).drop("loaded_at"), "lat", "lng").where(F.col("geohash").isNotNull())
    return placed.withColumns(
        {"fixed": fixed, "day": day, "is_holdout": F.col("avg_tmpr_c").isNotNull() & holdout_flag()}
    )


def _near_and_all(total: Column, n: Column, group: WindowSpec) -> tuple[Column, Column]:
    """Means over the group's days around each row's day, and over all its days; null without readings."""
    near = group.orderBy("day").rangeBetween(-WINDOW_DAYS, WINDOW_DAYS)
    means = [F.try_divide(F.sum(total).over(w), F.sum(n).over(w)) for w in (near, group)]
    return F.when(F.col("day") != NO_DAY, means[0]), means[1]


def _region_means(cell_days: DataFrame, region: str) -> DataFrame:
    """Means by region and day, from sums by cell and day."""
    days = cell_days.groupBy(region, "day").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    near, season = _near_and_all(F.col("s"), F.col("n"), Window.partitionBy(region))
    return days.select(region, "day", near.alias(f"{region}_near"), season.alias(f"{region}_all"))


def temperature_imputation(obs: DataFrame) -> DataFrame:
    """Holdout rows and rows lacking a Celsius value, each with ``predicted_c``."""
    learned = F.when(~F.col("is_holdout"), F.col("avg_tmpr_c"))
    asked = F.col("avg_tmpr_c").isNull() | F.col("is_holdout")
    # Readings without a fixed station have no station means; their dates spread them over the tasks.
    station = Window.partitionBy("fixed", F.when(F.col("fixed").isNull(), F.col("wthr_date")))
    near, season = _near_and_all(learned, learned.isNotNull().cast("int"), station)
    of_station = F.when(asked & F.col("fixed").isNotNull(), F.coalesce(near, season))
    current = stored(_prepared(obs).withColumn("of_station", of_station), "readings")
    # Days on which a cell has nothing to learn from count as well, since they may be asked for.
    sums = current.groupBy("geohash", "day").agg(
        F.coalesce(F.sum(learned), F.lit(0.0)).alias("s"), F.count(learned).alias("n"), F.max(asked).alias("asked")
    )
    cell_near, _ = _near_and_all(F.col("s"), F.col("n"), Window.partitionBy("geohash"))
    regions = {name: F.substring("geohash", 1, length) for name, length in (("r3", 3), ("r2", 2))}
    cell_days = stored(sums.withColumns({"cell_near": F.when(F.col("asked"), cell_near), **regions}), "cell-days")
    means = cell_days.where("asked").drop("asked", "s", "n")
    for region in regions:
        means = means.join(_region_means(cell_days, region), [region, "day"])
    overall = cell_days.agg(F.try_divide(F.sum("s"), F.sum("n")).alias("all_mean"))
    scored = current.where(asked).join(means, ["geohash", "day"]).crossJoin(F.broadcast(overall))  # one row
    fixed_pred = F.coalesce("of_station", "cell_near", "r3_near", "r2_near", "r2_all", "all_mean")
    # Readings without a fixed station are best served by the season mean of their region.
    pred = F.when(F.col("fixed").isNotNull(), fixed_pred).otherwise(F.coalesce("r2_all", "all_mean"))
    lo, hi = PREDICTION_RANGE_C
    return scored.select(
        *KEY,
        "is_holdout",
        F.when(F.col("is_holdout"), F.col("avg_tmpr_c") + F.lit(0.0)).alias("avg_tmpr_c"),  # -0.0 becomes 0.0
        F.least(F.greatest(pred, F.lit(lo)), F.lit(hi)).alias("predicted_c"),
    )


def holdout_mae(predictions: DataFrame) -> float:
    """Mean absolute error of ``predicted_c`` over the holdout rows."""
    row = predictions.where("is_holdout").agg(F.avg(F.abs(F.col("predicted_c") - F.col("avg_tmpr_c")))).first()
    return row[0]


def location_clusters(restaurants: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster restaurant points into ``k`` groups with k-means on 3-D unit vectors.

    Unit vectors keep points on either side of the antimeridian together.
    Returns id, cluster, lat, lng and the cluster centre as lat/lng.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    phi, lam = F.radians("lat"), F.radians("lng")
    pts = restaurants.select(
        "id",
        "lat",
        "lng",
        (F.cos(phi) * F.cos(lam)).alias("ux"),
        (F.cos(phi) * F.sin(lam)).alias("uy"),
        F.sin(phi).alias("uz"),
    )
    feats = VectorAssembler(inputCols=["ux", "uy", "uz"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    spark = restaurants.sparkSession
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, cx double, cy double, cz double",
    )
    clustered = model.transform(feats).select("id", "lat", "lng", F.col("cluster").cast("int"))
    return clustered.join(F.broadcast(centers), "cluster").select(
        "id",
        "cluster",
        "lat",
        "lng",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("center_lng"),
    )

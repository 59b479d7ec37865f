"""The enrichment job and the reports built on restaurants joined to weather by cell.

The job: repair missing restaurant coordinates from resolved addresses, give
restaurants and readings a precision-4 cell, left-join readings by cell and
publish Parquet partitioned by cell.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.coordinates import in_world
from geoweave.functions.geohash import (
    explode_neighbors,
    with_cell_bounds,
    with_geohash,
    with_geohash_from_xy,
    with_grid_xy,
)
from geoweave.operators.cell_join import (
    bounded_cells,
    cell_left_join,
    distinct_cells,
    join_for_writing,
    unmatched_rows,
)
from geoweave.operators.geocoding import LOOKUP_LOG_SCHEMA, geocode_addresses, resolve_addresses
from geoweave.operators.spatial import adaptive_cells, connected_components, nearest, pairs_within
from geoweave.plans import restaurants as R
from geoweave.plans import weather as W
from geoweave.session import stored
from geoweave.sources import part_tables, sinks
from geoweave.sources.restaurant_csv import read_restaurant_drops
from geoweave.sources.weather_tree import WEATHER_SCHEMA, read_weather_tree

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("franchise_id", T.IntegerType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("geocoded", T.ArrayType(T.DoubleType())),
        T.StructField("geohash", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("weather_lat", T.DoubleType()),
        T.StructField("weather_lng", T.DoubleType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

CROWDED_CELL = 20
STATION_RADIUS_KM = 10.0
TOP_K_BUCKETS = 64


# ---------------------------------------------------------------------------
# The job
# ---------------------------------------------------------------------------


def prepare_restaurants(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Restaurant branch: every row, coordinates repaired from the log, cell added."""
    return R.prepare(raw, resolve_addresses(geocoder_log))


def enrich(restaurants: DataFrame, observations: DataFrame) -> DataFrame:
    """Left-join prepared restaurants to prepared observations by cell (fan-out kept).

    Fails, naming them, when the sides share a column other than the cell.
    """
    return cell_left_join(restaurants, observations, "geohash").select(*ENRICHED_COLUMNS)


def enrichment_rows(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """All rows the job writes, as a lazy DataFrame."""
    return enrich(prepare_restaurants(raw, geocoder_log), W.prepare_observations(obs))


def publish_enriched(restaurants: DataFrame, observations: DataFrame, target: str) -> str:
    """Join prepared restaurants to prepared observations and publish a snapshot; returns its run id.

    The observations are read once: those that match are stored, and their cells
    then tell which restaurants found no reading.
    """
    restaurants = stored(restaurants, "prepared-restaurants")
    run_id = sinks.new_run_id()
    data = f"{target.rstrip('/')}/runs/{run_id}"
    write_enriched(restaurants, observations, data)
    sinks.commit_run(restaurants.sparkSession, target, run_id)
    return run_id


def write_enriched(restaurants: DataFrame, observations: DataFrame, path: str) -> None:
    """Write the left join of prepared restaurants to prepared observations, by cell."""
    matched, cells = join_for_writing(restaurants, observations)
    sinks.write_by_cell(matched, path, lying_by_cell=True)
    sinks.append_by_cell(unmatched_rows(restaurants, observations, F.broadcast(cells)), path)


def run_enrichment(
    spark: SparkSession,
    restaurant_drops: str,
    weather_root: str,
    geocoder_log: DataFrame,
    target: str,
    all_columns: bool = False,
) -> str:
    """Run the whole job from files and publish a snapshot under ``target``.

    Reads the CSV drops by header, the weather tree with its folder columns,
    resolves each needed address once from the log, joins by cell and
    publishes Parquet partitioned by cell. Returns the committed run id.
    ``all_columns`` passes on whatever columns the files have, beside those that the job needs.
    """
    raw = read_restaurant_drops(spark, restaurant_drops, all_columns=all_columns)
    obs = read_weather_tree(spark, weather_root, None if all_columns else WEATHER_SCHEMA)
    restaurants = R.prepare(raw, resolve_addresses(geocoder_log), raw.columns)
    return publish_enriched(restaurants, W.prepare_observations(obs, obs.columns), target)


def run_enrichment_with_lookups(
    spark: SparkSession,
    restaurant_drops: str,
    weather_root: str,
    log_path: str,
    transport: Callable[[str], tuple[int | None, str | None]],
    target: str,
    **lookup_options,
) -> str:
    """The whole job with live geocoding of addresses that the stored log does not resolve.

    Replies are added to the log at ``log_path`` before they are used, so a rerun asks
    only for what is still open. ``lookup_options`` go to ``geocode_addresses``.
    """
    log = spark.read.schema(LOOKUP_LOG_SCHEMA).parquet(log_path)
    needed = R.addresses_needing_lookup(read_restaurant_drops(spark, restaurant_drops), resolve_addresses(log))
    geocode_addresses(needed, transport, **lookup_options).write.mode("append").parquet(log_path)
    log = spark.read.schema(LOOKUP_LOG_SCHEMA).parquet(log_path)
    return run_enrichment(spark, restaurant_drops, weather_root, log, target)


def read_enriched(spark: SparkSession, target: str, schema: T.StructType = ENRICHED_SCHEMA) -> DataFrame:
    """The latest committed enrichment output."""
    return sinks.read_published(spark, target, schema).select(*schema.fieldNames())


def rows_per_cell(df: DataFrame) -> DataFrame:
    """Row count per cell value (null cell as its own row)."""
    return df.groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))


def audit_enrichment(
    spark: SparkSession,
    restaurant_drops: str,
    weather_root: str,
    geocoder_log: DataFrame,
    target: str,
) -> DataFrame:
    """Per cell: rows the latest committed run published against rows its inputs predict.

    The prediction is the fan-out of the same inputs the job reads (restaurant
    rows times readings in the cell, or the restaurant rows alone where the
    cell has no reading). Restaurants without a cell are compared as the null
    cell. ``status`` is ``ok`` when the counts agree, otherwise
    ``missing_rows`` or ``extra_rows``, so a run that lost or repeated part of
    its output shows which cells to look at. Both sides are grouped counts, so
    the comparison never moves the published rows themselves.
    """
    raw = read_restaurant_drops(spark, restaurant_drops)
    obs = read_weather_tree(spark, weather_root)
    predicted = join_fanout_by_cell(raw, obs, geocoder_log).select(
        F.col("geohash").alias("__p"), F.col("output_rows").alias("predicted_rows")
    )
    written = rows_per_cell(read_enriched(spark, target)).select(
        F.col("geohash").alias("__w"), F.col("rows").alias("written_rows")
    )
    both = predicted.join(written, predicted["__p"].eqNullSafe(written["__w"]), "full_outer")
    diff = F.col("written_rows") - F.col("predicted_rows")
    return both.select(
        F.coalesce("__p", "__w").alias("geohash"),
        F.coalesce("predicted_rows", F.lit(0)).cast("bigint").alias("predicted_rows"),
        F.coalesce("written_rows", F.lit(0)).cast("bigint").alias("written_rows"),
    ).select(
        "geohash",
        "predicted_rows",
        "written_rows",
        diff.alias("difference"),
        F.when(diff == 0, F.lit("ok")).when(diff < 0, F.lit("missing_rows")).otherwise(F.lit("extra_rows")).alias("status"),
    )


def incremental_rows(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Matched rows for readings that landed after ``cutoff`` (inner join on the cell), lying by cell."""
    new_obs = W.prepare_observations(obs.where(F.col("loaded_at") > F.lit(cutoff)))
    return join_for_writing(prepare_restaurants(raw, geocoder_log), new_obs)[0].select(*ENRICHED_COLUMNS)


def append_increment(
    spark: SparkSession, rows: DataFrame, target: str, cutoff: dt.datetime, lying_by_cell: bool = False
) -> str:
    """Append rows to the enriched output kept by increments, and record the cutoff they cover; returns the run id.

    ``cutoff`` is the latest ``loaded_at`` among the readings the rows were made
    from. Existing files are never rewritten. Rows and cutoff are committed by one record, so a run that
    stops at any point adds neither, and the next run starts after the last cutoff whose rows are there.
    Rows that are ``lying_by_cell``, as :func:`incremental_rows` gives them, are written where they are.
    """
    run_id = sinks.new_run_id()
    written = part_tables.write_parts(rows, target, "enriched", "geohash", run_id, lying_by_cell)
    part_tables.publish(spark, target, run_id, [written], cutoff=cutoff)
    return run_id


def read_maintained(spark: SparkSession, target: str) -> DataFrame:
    """The enriched output as the last complete increment or delivery left it."""
    return part_tables.read_parts(spark, target, "enriched", ENRICHED_SCHEMA, "geohash")


def update_enriched(spark: SparkSession, target: str, drops: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> str | None:
    """Take a delivery into the enriched output of current restaurants and current readings.

    ``drops`` and ``obs`` hold the delivery's restaurant rows and readings, ``geocoder_log`` the whole
    log so far. The target also keeps the current restaurants and readings themselves, so a delivery is
    compared with these alone. Only cells whose restaurants or readings change are joined
    and written again. All of it is published by one commit: a run that stops can run
    again, and readers see a delivery whole or not at all. Returns the run id, or None if nothing changed.
    """
    run_id = sinks.new_run_id()

    def known(name: str, like: DataFrame, by: str, only: DataFrame | None = None) -> DataFrame:
        return part_tables.read_parts(spark, target, name, like.schema, by, only)

    def of(rows: DataFrame, by: str, parts: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.join(parts, part_tables.part_name(by) == parts["part"], how)

    # Restaurants are few beside readings: all current ones are prepared again, as an address may have been resolved.
    delivered = R.with_bucket(drops.select(*R.RAW_COLUMNS))
    old_master = known("master", delivered, "bucket")
    master = stored(R.with_bucket(R.merge_into_master(old_master, delivered)), "master")
    prepared = stored(R.with_bucket(R.prepare(master, resolve_addresses(geocoder_log))), "prepared")
    old_prepared = known("restaurants", prepared, "bucket")

    # A reading's shelf follows from its key, so a delivery can only touch the shelves of its own readings.
    arrived = stored(W.with_shelf(obs), "arrived")
    old_readings = known("readings", arrived, "shelf", arrived.select(F.col("shelf").alias("part")))
    readings = stored(W.with_shelf(W.merge_readings(old_readings, arrived)), "readings")

    def changed(old: DataFrame, new: DataFrame, by: str) -> DataFrame:
        return stored(part_tables.changed_parts(old, new, by), "changed")

    corrected = part_tables.changed_parts(old_readings, readings, "geohash")
    inhabited = prepared.select(part_tables.part_name("geohash").alias("part"))
    moved = part_tables.changed_parts(old_prepared, prepared, "geohash")
    cells = stored(moved.union(corrected.join(inhabited, "part", "left_semi")).distinct(), "cells")
    shelves = changed(old_readings, readings, "shelf")
    tables = [
        ("master", master, "bucket", changed(old_master, master, "bucket")),
        ("restaurants", prepared, "bucket", changed(old_prepared, prepared, "bucket")),
        ("readings", readings, "shelf", shelves),
    ]
    if cells.isEmpty() and all(parts.isEmpty() for *_, parts in tables):
        return None

    others = of(known("readings", arrived, "shelf"), "shelf", shelves, "left_anti")
    weather = W.prepare_observations(of(of(readings, "shelf", shelves).unionByName(others), "geohash", cells))
    written = [part_tables.write_parts(of(rows, by, parts), target, name, by, run_id) for name, rows, by, parts in tables]
    restaurants = stored(of(prepared, "geohash", cells).drop("bucket"), "changed-restaurants")
    write_enriched(restaurants, weather, part_tables.run_folder(target, "enriched", run_id))
    written.append(part_tables.written_parts(spark, target, "enriched", ENRICHED_SCHEMA, "geohash", run_id))
    replaced = [parts.select(F.lit(name).alias("name"), "part") for name, _, _, parts in [*tables, ("enriched", None, None, cells)]]
    part_tables.publish(spark, target, run_id, written, functools.reduce(DataFrame.union, replaced))
    return run_id


# ---------------------------------------------------------------------------
# Current restaurants and their weather
# ---------------------------------------------------------------------------


def current_restaurants(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Prepared current restaurants (one row per id)."""
    return R.current(raw, resolve_addresses(geocoder_log))


def current_with_cell(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    return current_restaurants(raw, geocoder_log).where(F.col("geohash").isNotNull())


def restaurant_daily_temperature(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Each current restaurant with its cell's daily temperature, per date with readings."""
    cur = current_with_cell(raw, geocoder_log).select("id", "geohash")
    days = W.cell_daily_weather(obs).where(F.col("avg_tmpr_c").isNotNull()).select(
        "geohash", "wthr_date", "readings", "avg_tmpr_c", "min_tmpr_c", "max_tmpr_c"
    )
    return cur.join(days, "geohash").select(
        "id", "geohash", "wthr_date", "readings", "avg_tmpr_c", "min_tmpr_c", "max_tmpr_c"
    )


def restaurant_hot_days(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant with a cell: days with data and days above 30 °C."""
    cur = current_with_cell(raw, geocoder_log).select("id", "geohash")
    days = W.cell_daily_weather(obs).where(F.col("avg_tmpr_c").isNotNull())
    per_cell = days.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(F.col("avg_tmpr_c") > W.HOT_C).alias("hot_days"),
    )
    return cur.join(per_cell, "geohash", "left").select(
        "id",
        "geohash",
        F.coalesce("days_with_data", F.lit(0)).cast("bigint").alias("days_with_data"),
        F.coalesce("hot_days", F.lit(0)).cast("bigint").alias("hot_days"),
    )


def restaurant_rain_days(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant with a cell: days its cell recorded rain, and the rain total.

    A day counts as wet when the cell's summed precipitation that day is above
    zero; days without any precipitation value are not counted as dry or wet.
    """
    cur = current_with_cell(raw, geocoder_log).select("id", "geohash")
    days = W.cell_daily_weather(obs).where(F.col("total_precip_mm").isNotNull())
    per_cell = days.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("days_with_precip"),
        F.count_if(F.col("total_precip_mm") > 0).alias("wet_days"),
        F.sum("total_precip_mm").alias("precip_mm"),
    )
    return cur.join(per_cell, "geohash", "left").select(
        "id",
        "geohash",
        F.coalesce("days_with_precip", F.lit(0)).cast("bigint").alias("days_with_precip"),
        F.coalesce("wet_days", F.lit(0)).cast("bigint").alias("wet_days"),
        "precip_mm",
    )


def restaurant_monthly_weather(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant and month: days, mean daily temperature, hottest daily max."""
    daily = restaurant_daily_temperature(raw, obs, geocoder_log)
    return daily.groupBy("id", F.substring("wthr_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
        F.max("max_tmpr_c").alias("max_tmpr_c"),
    )


def franchise_temperature_summary(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per franchise: restaurants with weather, restaurant-days, mean temperature, hot days.

    Aggregates per cell first, so a crowded cell costs one row per (cell, franchise).
    """
    cur = current_with_cell(raw, geocoder_log).where(F.col("franchise_id").isNotNull())
    days = W.cell_daily_weather(obs).where(F.col("avg_tmpr_c").isNotNull())
    per_cell = days.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("d"),
        F.sum("avg_tmpr_c").alias("s"),
        F.count_if(F.col("avg_tmpr_c") > W.HOT_C).alias("h"),
    )
    per_franchise_cell = cur.groupBy("franchise_id", "geohash").agg(F.count(F.lit(1)).alias("r"))
    joined = per_franchise_cell.join(per_cell, "geohash")
    return joined.groupBy("franchise_id").agg(
        F.sum("r").alias("restaurants"),
        F.sum(F.col("r") * F.col("d")).alias("restaurant_days"),
        (F.sum(F.col("r") * F.col("s")) / F.sum(F.col("r") * F.col("d"))).alias("avg_tmpr_c"),
        F.sum(F.col("r") * F.col("h")).alias("hot_days"),
    )


def restaurants_per_cell(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """How current restaurants spread over cells."""
    cur = current_with_cell(raw, geocoder_log)
    total = cur.agg(F.count(F.lit(1)).alias("total"))
    per = cur.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("restaurants"), F.count_distinct("franchise_id").alias("franchises")
    )
    # The global total is exactly one row, so broadcasting it is bounded by construction.
    one = F.lit(1)
    return per.withColumn("__k", one).join(F.broadcast(total.withColumn("__k", one)), "__k").select(
        "geohash", "restaurants", "franchises", (F.col("restaurants") / F.col("total")).alias("share")
    )


def franchise_presence_per_cell(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per cell: restaurants, competing franchises and the franchise with most restaurants."""
    cur = current_with_cell(raw, geocoder_log).where(F.col("franchise_id").isNotNull())
    per = cur.groupBy("geohash", "franchise_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("geohash").agg(
        F.sum("n").alias("restaurants"),
        F.count(F.lit(1)).alias("franchises"),
        F.min(F.struct((-F.col("n")).alias("k"), "franchise_id", "n")).alias("top"),
    ).select(
        "geohash",
        "restaurants",
        "franchises",
        F.col("top.franchise_id").alias("top_franchise_id"),
        F.col("top.n").alias("top_restaurants"),
    )


def join_fanout_by_cell(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per cell of the prepared restaurants: rows on each side and rows the job writes."""
    rest = prepare_restaurants(raw, geocoder_log).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("restaurant_rows")
    )
    readings = (
        W.prepare_observations(obs)
        .where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return (
        rest.join(readings, "geohash", "left")
        .withColumn("readings", F.coalesce("readings", F.lit(0)).cast("bigint"))
        .withColumn(
            "output_rows",
            F.when(F.col("readings") > 0, F.col("restaurant_rows") * F.col("readings")).otherwise(
                F.col("restaurant_rows")
            ),
        )
        .select("geohash", "restaurant_rows", "readings", "output_rows")
    )


def top_cells_by_fanout(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame, k: int = 20) -> DataFrame:
    """The k cells producing the most joined rows, ranked."""
    top = (
        join_fanout_by_cell(raw, obs, geocoder_log)
        .where(F.col("geohash").isNotNull())
        .orderBy(F.col("output_rows").desc(), F.col("geohash").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("output_rows").desc(), F.col("geohash").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "geohash", "restaurant_rows", "readings", "output_rows"
    )


def unmatched_restaurants(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Restaurant rows that get no weather, with the reason."""
    prep = prepare_restaurants(raw, geocoder_log)
    cells = bounded_cells(W.prepare_observations(obs))
    no_match = prep.join(cells, "geohash", "left_anti")
    return no_match.select(
        "id",
        "source_file",
        "address",
        "geohash",
        F.when(F.col("geohash").isNull(), F.lit("no_cell")).otherwise(F.lit("no_reading")).alias("reason"),
    )


def weather_cells_without_restaurants(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Cells with readings but no restaurant row: their readings and stations."""
    rest_cells = bounded_cells(prepare_restaurants(raw, geocoder_log))
    prep = W.prepare_observations(obs).where(F.col("geohash").isNotNull())
    return (
        prep.join(rest_cells, "geohash", "left_anti")
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("station").alias("stations"))
    )


def enrichment_coverage_by_country(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per country: current restaurants, those with a cell, those receiving weather."""
    from geoweave.functions.text import country_key

    cur = current_restaurants(raw, geocoder_log)
    cells = bounded_cells(W.prepare_observations(obs)).withColumn("__w", F.lit(True))
    flagged = cur.join(cells, "geohash", "left")
    return (
        flagged.groupBy(country_key("country").alias("country_key"))
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.count("geohash").alias("with_cell"),
            F.count("__w").alias("with_weather"),
        )
        .withColumn("coverage", F.col("with_weather") / F.col("restaurants"))
    )


def hottest_cells_per_day(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k hottest cells holding current restaurants."""
    cells = bounded_cells(current_with_cell(raw, geocoder_log))
    days = W.cell_daily_weather(obs).where(F.col("avg_tmpr_c").isNotNull()).join(cells, "geohash", "left_semi")
    return rank_hottest(days, k)


def rank_hottest(days: DataFrame, k: int) -> DataFrame:
    """Rank 1..k per wthr_date by avg_tmpr_c descending, then geohash ascending."""
    # Means of equal readings can differ in the last bits with summation order; rounding to
    # nine decimals keeps such ties equal, so the cell name decides them.
    order = [F.round("avg_tmpr_c", 9).desc(), F.col("geohash").asc()]
    # Two stages: the k best of each (date, hash bucket) first, so no task ranks a whole date.
    bucket = F.pmod(F.xxhash64("geohash"), F.lit(TOP_K_BUCKETS))
    local = Window.partitionBy("wthr_date", bucket).orderBy(*order)
    pre = days.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r")
    w = Window.partitionBy("wthr_date").orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("wthr_date", "rank", "geohash", "avg_tmpr_c")
    )


def neighbor_cell_weather(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant: readings in its cell, in the eight around it, and their mean.

    Readings are first reduced to one row per cell (count, temperature sum and
    count), so each restaurant joins at most nine small rows.
    """
    latest = W.latest_readings(obs)
    per_cell = (
        with_geohash(latest, "lat", "lng")
        .where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("avg_tmpr_c").alias("s"),
            F.count("avg_tmpr_c").alias("m"),
        )
        .withColumnRenamed("geohash", "ncell")
    )
    cur = current_with_cell(raw, geocoder_log).select("id", "geohash", "lat", "lng")
    grid = with_grid_xy(cur, "lat", "lng", "gx", "gy")
    around = explode_neighbors(grid, "gx", "gy", "nx", "ny")
    around = with_geohash_from_xy(around, "nx", "ny", "ncell")
    # One row per precision-4 cell, so at most 2**20 rows: broadcast, and the restaurants never shuffle.
    joined = around.join(F.broadcast(per_cell), "ncell", "left")
    agg = joined.groupBy("id", "geohash").agg(
        F.sum(F.when(F.col("is_self"), F.col("n"))).alias("own"),
        F.sum(F.when(~F.col("is_self"), F.col("n"))).alias("nb"),
        F.sum("s").alias("s"),
        F.sum("m").alias("m"),
    )
    return agg.select(
        "id",
        "geohash",
        F.coalesce("own", F.lit(0)).cast("bigint").alias("own_readings"),
        F.coalesce("nb", F.lit(0)).cast("bigint").alias("neighbor_readings"),
        F.when(F.col("m") > 0, F.col("s") / F.col("m")).alias("avg_tmpr_c"),
    )


def placed_current(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    return (
        current_with_cell(raw, geocoder_log)
        .where(in_world("lat", "lng"))
        .select("id", "lat", "lng")
    )


def stations(obs: DataFrame) -> DataFrame:
    return W.station_points(obs).select(
        "station", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )


def nearest_station(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant: the nearest fixed station and its distance."""
    return nearest(
        placed_current(raw, geocoder_log),
        stations(obs),
        "id",
        "station",
        ("lat", "lng"),
        ("s_lat", "s_lng"),
    ).select("id", "station", "distance_km")


def stations_within_radius(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Every (current restaurant, fixed station) pair within 10 km."""
    return pairs_within(
        placed_current(raw, geocoder_log), stations(obs), STATION_RADIUS_KM, ("lat", "lng"), ("s_lat", "s_lng")
    ).select("id", "station", "distance_km")


def geohash_prefix_rollup(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Current restaurants per geohash prefix at precisions 1 to 4."""
    cur = current_with_cell(raw, geocoder_log).select("geohash")
    prefixes = cur.select(
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("precision"), F.substring("geohash", 1, p).alias("prefix")) for p in range(1, 5)])
        ).alias("p")
    ).select("p.precision", "p.prefix")
    return prefixes.groupBy("precision", "prefix").agg(F.count(F.lit(1)).alias("restaurants"))


def cell_bounds(raw: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Bounding box and centre of every cell holding a current restaurant."""
    cells = distinct_cells(current_with_cell(raw, geocoder_log))
    return with_cell_bounds(cells, "geohash").select(
        "geohash", "min_lat", "max_lat", "min_lng", "max_lng", "center_lat", "center_lng"
    )


def adaptive_cell_split(raw: DataFrame, geocoder_log: DataFrame, max_per_cell: int = 50) -> DataFrame:
    """Finer cells for crowded areas until no cell holds more than ``max_per_cell`` restaurants."""
    cur = current_with_cell(raw, geocoder_log)
    fine = with_geohash(cur, "lat", "lng", "gh8", precision=8).select("gh8")
    return adaptive_cells(fine, "gh8", max_per_cell=max_per_cell)


def hot_zone_components(raw: DataFrame, geocoder_log: DataFrame, threshold: int = CROWDED_CELL) -> DataFrame:
    """Connected zones of adjacent crowded cells, each named by its smallest cell."""
    from geoweave.functions.geohash import with_xy_of_cell

    per = stored(restaurants_per_cell(raw, geocoder_log).where(F.col("restaurants") >= threshold), "crowded-cells")
    crowded = with_xy_of_cell(per.select("geohash", "restaurants"), "geohash", "gx", "gy")
    around = explode_neighbors(crowded, "gx", "gy", "nx", "ny", include_self=False)
    around = with_geohash_from_xy(around, "nx", "ny", "ncell")
    # Stored, because every round of the search for components reads the links again.
    edges = stored(
        around.join(crowded.select(F.col("geohash").alias("ncell")), "ncell").select(
            F.col("geohash").alias("src"), F.col("ncell").alias("dst")
        ),
        "zone-links",
    )
    labels = connected_components(crowded.select(F.col("geohash").alias("node")), edges, "node")
    zones = labels.join(per.select(F.col("geohash").alias("node"), "restaurants"), "node")
    totals = zones.groupBy("label").agg(
        F.count(F.lit(1)).alias("zone_cells"), F.sum("restaurants").alias("zone_restaurants")
    )
    return zones.join(totals, "label").select(
        F.col("node").alias("geohash"), F.col("label").alias("zone"), "zone_cells", "zone_restaurants"
    )

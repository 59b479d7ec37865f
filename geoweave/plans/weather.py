"""Weather-side jobs: cells, quarantines, deduplication, station and cell summaries.

Functions take the readings as read from the weather tree (columns of
:data:`geoweave.sources.weather_tree.WEATHER_SCHEMA`) and return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions.geohash import valid_point, with_geohash
from geoweave.operators.versions import latest_per_key, repeated_rows
from geoweave.sources import part_tables
from geoweave.sources.sinks import publish_table
from geoweave.sources.weather_tree import folder_date, folder_date_text

MOBILE_STATION = "MOBILE-0000"
SPAN_FIRST = dt.date(2023, 6, 1)
SPAN_LAST = dt.date(2023, 8, 31)
HOT_C = 30.0
UNIT_TOLERANCE_F = 0.15
LATE_AFTER_DAYS = 2
ANOMALY_Z = 3.0
ANOMALY_MIN_ROWS = 10

READING_COLUMNS = [
    "station",
    "lat",
    "lng",
    "wthr_date",
    "avg_tmpr_c",
    "avg_tmpr_f",
    "precip_mm",
    "loaded_at",
    "year",
    "month",
    "day",
]


def weather_cells(obs: DataFrame) -> DataFrame:
    """Every reading with its precision-4 cell; null for unusable coordinates."""
    return with_geohash(obs, "lat", "lng").select("station", "lat", "lng", "wthr_date", "geohash")


def prepare_observations(obs: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Readings with lat/lng named weather_lat/weather_lng and their cell added.

    ``columns`` are those of ``obs`` to keep; points may bear either pair of names.
    """
    renamed = obs.select(*columns).withColumnsRenamed({"lat": "weather_lat", "lng": "weather_lng"})
    return with_geohash(renamed, "weather_lat", "weather_lng")


def with_shelf(obs: DataFrame, shelves: int = 16) -> DataFrame:
    """Readings that have a cell, with it and the ``shelf`` where a maintained table keeps them.

    A shelf holds one month of some cells, so a delivery of recent readings leaves older months alone.
    """
    month = F.coalesce(F.date_format(F.try_to_date("wthr_date", "yyyy-MM-dd"), "yyyyMM"), F.lit("0"))
    placed = with_geohash(obs.select(*READING_COLUMNS), "lat", "lng").where(F.col("geohash").isNotNull())
    return placed.withColumn("shelf", F.concat_ws("-", month, F.pmod(F.xxhash64("geohash"), F.lit(shelves))))


def coordinate_quarantine(obs: DataFrame) -> DataFrame:
    """Readings whose coordinates cannot give a cell, with the reason."""
    lat, lng = F.col("lat"), F.col("lng")
    reason = (
        F.when(lat.isNull() | lng.isNull(), F.lit("null"))
        .when(F.isnan(lat) | F.isnan(lng) | (F.abs(lat) == float("inf")) | (F.abs(lng) == float("inf")), F.lit("not_finite"))
        .otherwise(F.lit("out_of_range"))
    )
    ok = F.coalesce(valid_point("lat", "lng"), F.lit(False))
    return obs.where(~ok).select(
        "station", "lat", "lng", "wthr_date", "loaded_at", "year", "month", "day", reason.alias("reason")
    )


def folder_date_mismatch(obs: DataFrame) -> DataFrame:
    """Readings stored in a day folder other than their own reading date."""
    reason = F.when(F.col("wthr_date").isNull(), F.lit("no_date")).when(
        F.col("wthr_date") != folder_date_text(), F.lit("other_day")
    )
    return (
        obs.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("station", "wthr_date", "year", "month", "day", "loaded_at", "reason")
    )


def unit_mismatch(obs: DataFrame) -> DataFrame:
    """Readings whose Fahrenheit value disagrees with their Celsius value."""
    expected = F.col("avg_tmpr_c") * 9 / 5 + 32
    return (
        obs.withColumn("expected_f", expected)
        .where(
            F.col("avg_tmpr_c").isNotNull()
            & F.col("avg_tmpr_f").isNotNull()
            & (F.abs(F.col("avg_tmpr_f") - F.col("expected_f")) > UNIT_TOLERANCE_F)
        )
        .select("station", "wthr_date", "avg_tmpr_c", "avg_tmpr_f", "expected_f", "loaded_at")
    )


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical values."""
    return repeated_rows(obs.select(*READING_COLUMNS))


def latest_readings(obs: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """One current row per (station, wthr_date, lat, lng): the latest load wins.

    ``columns`` are those to keep, the key and ``loaded_at`` among them.
    """
    return latest_per_key(
        obs.select(*columns).where(F.col("wthr_date").isNotNull()), ["station", "wthr_date", "lat", "lng"], ["loaded_at"]
    )


def latest_temperatures(obs: DataFrame) -> DataFrame:
    """Key, ``loaded_at`` and ``avg_tmpr_c`` of :func:`latest_readings`, without moving the other columns."""
    return latest_readings(obs, ["station", "lat", "lng", "wthr_date", "avg_tmpr_c", "loaded_at"])


def merge_readings(table: DataFrame | None, new: DataFrame) -> DataFrame:
    """Upsert readings into a table keyed by (station, wthr_date, lat, lng).

    The winner of a key is the latest load over the union, so merging the same
    readings again changes nothing.
    """
    rows = new.select(*READING_COLUMNS)
    if table is not None:
        rows = table.select(*READING_COLUMNS).unionByName(rows)
    return latest_readings(rows)


def upsert_readings(spark: SparkSession, obs: DataFrame, table: str) -> str | None:
    """Merge readings into the table of current readings; only changed buckets of keys are written again."""
    rows = obs.select(*READING_COLUMNS)
    return part_tables.merge_by_key(spark, table, "readings", rows, ["station", "wthr_date", "lat", "lng"], merge_readings)


def repaired_readings(obs: DataFrame) -> DataFrame:
    """One current reading per station, reading date and point, filed under its own date.

    The reading date is ``wthr_date`` or, where that is no date, the folder's. A missing
    Celsius value comes from Fahrenheit, and Fahrenheit always follows from Celsius.
    Readings without a cell are left out (see :func:`unplaced_readings`).
    """
    own = F.when(F.col("wthr_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("wthr_date", "yyyy-MM-dd"))
    dated = obs.select(*READING_COLUMNS).where(F.coalesce(valid_point("lat", "lng"), F.lit(False)))
    dated = dated.withColumn("wthr_date", F.coalesce(own, folder_date()).cast("string"))
    order = ["loaded_at", "avg_tmpr_c", "avg_tmpr_f", "precip_mm"]
    latest = latest_per_key(dated, ["station", "wthr_date", "lat", "lng"], order)
    celsius = F.coalesce(F.col("avg_tmpr_c"), (F.col("avg_tmpr_f") - 32) / 1.8)
    day = F.to_date("wthr_date")
    return latest.withColumn("avg_tmpr_c", celsius).withColumns(
        {"avg_tmpr_f": F.col("avg_tmpr_c") * 1.8 + 32, "year": F.year(day), "month": F.month(day), "day": F.day(day)}
    )


def unplaced_readings(obs: DataFrame) -> DataFrame:
    """Readings as given whose point has no cell."""
    return obs.select(*READING_COLUMNS).where(~F.coalesce(valid_point("lat", "lng"), F.lit(False)))


def rebuild_tree(obs: DataFrame, target: str) -> str:
    """Publish the repaired readings as ``target/tree``, by day, and those without a cell as
    ``target/unplaced``; returns the run id of the tree."""
    publish_table(unplaced_readings(obs), f"{target}/unplaced")
    return publish_table(repaired_readings(obs), f"{target}/tree", ["year", "month", "day"])


def late_rows(obs: DataFrame) -> DataFrame:
    """Per folder day: rows, rows landing two or more days late, and the longest delay.

    A folder whose numbers are no date has no late rows and no delay.
    """
    midnight = F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    delay_s = F.unix_micros(F.col("loaded_at")) - F.unix_micros(midnight)
    late = delay_s >= LATE_AFTER_DAYS * 86400 * 1_000_000
    return (
        obs.groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            (F.max(delay_s) / 3.6e9).alias("max_delay_hours"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select("year", "month", "day", "rows", "late_rows", "late_share", "max_delay_hours")
    )


def _span_dates():
    d = F.try_to_date(F.col("wthr_date"), "yyyy-MM-dd")
    return d, d.between(F.lit(SPAN_FIRST), F.lit(SPAN_LAST))


def station_completeness(obs: DataFrame) -> DataFrame:
    """Per fixed station: days reported in the span, first and last date, longest gap."""
    d, in_span = _span_dates()
    days = (
        obs.where((F.col("station") != MOBILE_STATION) & F.col("station").isNotNull() & in_span)
        .select("station", d.alias("d"))
        .distinct()
    )
    w = Window.partitionBy("station").orderBy("d")
    gaps = days.withColumn("gap", F.date_diff("d", F.lag("d").over(w)) - 1)
    span_days = (SPAN_LAST - SPAN_FIRST).days + 1
    return gaps.groupBy("station").agg(
        F.count(F.lit(1)).alias("days_reported"),
        (F.lit(span_days) - F.count(F.lit(1))).alias("days_missing"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.greatest(
            F.coalesce(F.max("gap"), F.lit(0)),
            F.date_diff(F.min("d"), F.lit(SPAN_FIRST)),
            F.date_diff(F.lit(SPAN_LAST), F.max("d")),
        ).cast("bigint").alias("longest_gap"),
    )


def station_day_values(latest: DataFrame) -> DataFrame:
    """Per fixed station and date: mean avg_tmpr_c over its current readings of that date."""
    return (
        latest.where(
            (F.col("station") != MOBILE_STATION) & F.col("station").isNotNull() & F.col("avg_tmpr_c").isNotNull()
        )
        .groupBy("station", "wthr_date")
        .agg(F.avg("avg_tmpr_c").alias("value"))
    )


def station_gap_fill(obs: DataFrame) -> DataFrame:
    """Every fixed station with any value gets one row per span date; gaps carry the last value.

    Values from before the span count too: the latest of them fills the days up to the
    station's first value within the span.
    """
    values = station_day_values(latest_temperatures(obs)).withColumn(
        "obs_date", F.try_to_date(F.col("wthr_date"), "yyyy-MM-dd")
    )
    calendar = (
        values.select("station")
        .distinct()
        .withColumn("obs_date", F.explode(F.sequence(F.lit(SPAN_FIRST), F.lit(SPAN_LAST))))
    )
    daily = calendar.join(
        values.where(F.col("obs_date").between(F.lit(SPAN_FIRST), F.lit(SPAN_LAST))).select(
            "station", "obs_date", "value"
        ),
        ["station", "obs_date"],
        "left",
    )
    earlier = values.where(F.col("obs_date") < F.lit(SPAN_FIRST)).groupBy("station")
    daily = daily.unionByName(earlier.agg(F.max("obs_date").alias("obs_date"), F.max_by("value", "obs_date").alias("value")))
    w = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "station",
        "obs_date",
        F.last("value", ignorenulls=True).over(w).alias("avg_tmpr_c"),
        (F.col("value").isNull() & F.last("value", ignorenulls=True).over(w).isNotNull()).alias("filled"),
    ).where(F.col("obs_date") >= F.lit(SPAN_FIRST))


def station_anomalies(obs: DataFrame) -> DataFrame:
    """Readings more than three standard deviations from their station's mean."""
    rows = latest_temperatures(obs).where(
        (F.col("station") != MOBILE_STATION) & F.col("station").isNotNull() & F.col("avg_tmpr_c").isNotNull()
    )
    stats = rows.groupBy("station").agg(
        F.avg("avg_tmpr_c").alias("mean_c"),
        F.stddev_pop("avg_tmpr_c").alias("sd"),
        F.count(F.lit(1)).alias("n"),
    ).where((F.col("n") >= ANOMALY_MIN_ROWS) & (F.col("sd") > 0))
    z = (F.col("avg_tmpr_c") - F.col("mean_c")) / F.col("sd")
    return (
        rows.join(stats, "station")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > ANOMALY_Z)
        .select("station", "wthr_date", "avg_tmpr_c", "mean_c", "z")
    )


def cell_daily(latest: DataFrame) -> DataFrame:
    """Per (cell, reading date) over current readings: counts and temperature/precipitation stats."""
    cells = with_geohash(latest.where(F.col("wthr_date").isNotNull()), "lat", "lng").where(
        F.col("geohash").isNotNull()
    )
    return cells.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station").alias("stations"),
        F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
        F.min("avg_tmpr_c").alias("min_tmpr_c"),
        F.max("avg_tmpr_c").alias("max_tmpr_c"),
        F.sum("precip_mm").alias("total_precip_mm"),
    )


def cell_daily_weather(obs: DataFrame) -> DataFrame:
    return cell_daily(latest_readings(obs))


def _day_values(obs: DataFrame) -> DataFrame:
    return (
        cell_daily_weather(obs)
        .where(F.col("avg_tmpr_c").isNotNull())
        .select("geohash", "wthr_date", "avg_tmpr_c", F.try_to_date(F.col("wthr_date"), "yyyy-MM-dd").alias("d"))
        .where(F.col("d").isNotNull())
    )


def rolling_7day(obs: DataFrame) -> DataFrame:
    """Trailing seven-day mean of each cell's daily temperature; missing days are not filled."""
    days = _day_values(obs).withColumn("dn", F.unix_date("d"))
    w = Window.partitionBy("geohash").orderBy("dn").rangeBetween(-6, 0)
    return days.select(
        "geohash",
        "wthr_date",
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        F.avg("avg_tmpr_c").over(w).alias("rolling_avg_c"),
    )


def day_over_day(obs: DataFrame) -> DataFrame:
    """Change of each cell's daily temperature from the previous calendar day."""
    before = Window.partitionBy("geohash").orderBy(F.unix_date("d")).rangeBetween(-1, -1)
    days = _day_values(obs).withColumn("prev", F.collect_list("avg_tmpr_c").over(before))
    return days.withColumn("prev_avg_c", F.explode("prev")).select(
        "geohash",
        "wthr_date",
        "prev_avg_c",
        "avg_tmpr_c",
        (F.col("avg_tmpr_c") - F.col("prev_avg_c")).alias("change_c"),
    )


def approx_stations_per_day(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per folder day: exact rows and a HyperLogLog estimate of distinct stations."""
    return obs.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station", rsd).cast("double").alias("stations_est"),
    )


def approx_cell_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cell: reading count and approximate median and 90th percentile of avg_tmpr_c.

    Uses mergeable quantile sketches, so no cell's readings are ever sorted in one task.
    """
    cells = with_geohash(obs, "lat", "lng").where(
        F.col("geohash").isNotNull() & F.col("avg_tmpr_c").isNotNull()
    )
    q = F.percentile_approx("avg_tmpr_c", [0.5, 0.9], accuracy)
    return cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "geohash", "readings", F.col("q")[0].alias("p50_c"), F.col("q")[1].alias("p90_c")
    )


def station_points(obs: DataFrame) -> DataFrame:
    """Per fixed station: its most frequent point among rows with a cell, and counts.

    Ties go to the smallest lat, then lng.
    """
    fixed = obs.where((F.col("station") != MOBILE_STATION) & F.col("station").isNotNull())
    celled = with_geohash(fixed, "lat", "lng").where(F.col("geohash").isNotNull())
    per_point = celled.groupBy("station", "lat", "lng", "geohash").agg(F.count(F.lit(1)).alias("n"))
    best = per_point.groupBy("station").agg(
        F.min(F.struct((-F.col("n")).alias("k"), "lat", "lng", "geohash")).alias("b"),
        F.count(F.lit(1)).alias("points"),
    )
    rows = fixed.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    return best.join(rows, "station").select(
        "station", F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng"), F.col("b.geohash").alias("geohash"),
        "points", "rows",
    )


def folder_range(obs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Readings whose folder date lies in [first, last]."""
    return obs.where(folder_date().between(F.lit(first), F.lit(last)))

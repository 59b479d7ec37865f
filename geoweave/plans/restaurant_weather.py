"""The weather of restaurants over time: past places, nearby stations, corrections and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geohash import with_geohash
from geoweave.operators.cell_join import bounded_cells
from geoweave.operators.geocoding import resolve_addresses
from geoweave.operators.spatial import pairs_within
from geoweave.operators.versions import latest_per_key
from geoweave.plans import enrichment as E
from geoweave.plans import restaurants as R
from geoweave.plans import weather as W

STATION_RANGE_KM = 100.0
STATIONS_USED = 3
MIN_DISTANCE_KM = 0.1  # closer stations weigh no more than this distance gives
REPORT_TOLERANCE_C = 0.000001
FORECAST_DAYS = 14
FORECAST_MIN_DATES = 30


def weather_at_past_locations(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per restaurant and date: the weather of the cell where it stood on that date.

    A version holds from its batch date until the restaurant's next batch; the first
    one also covers all earlier dates. A version without a cell gives no rows.
    """
    batches = latest_per_key(
        raw.select(*R.RAW_COLUMNS).withColumn("batch", R.batch_date()), ["id", "batch"], ["source_file"]
    )
    placed = R.prepare(batches, resolve_addresses(geocoder_log)).select("id", R.batch_date().alias("batch"), "geohash")
    by_batch = Window.partitionBy("id").orderBy("batch")
    in_force = placed.select(
        "id",
        "geohash",
        "batch",
        F.when(F.row_number().over(by_batch) > 1, F.col("batch")).alias("first_day"),
        F.lead("batch").over(by_batch).alias("next_batch"),
    ).where(F.col("geohash").isNotNull())
    days = W.cell_daily_weather(obs).where(F.col("avg_tmpr_c").isNotNull()).select(
        "geohash", "wthr_date", "readings", "avg_tmpr_c"
    )
    then = (F.col("first_day").isNull() | (F.col("wthr_date") >= F.col("first_day"))) & (
        F.col("next_batch").isNull() | (F.col("wthr_date") < F.col("next_batch"))
    )
    return in_force.join(days, "geohash").where(then).select(
        "id", "wthr_date", F.try_to_date("batch", "yyyy-MM-dd").alias("batch_date"), "geohash", "readings", "avg_tmpr_c"
    )


def interpolated_temperature(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame) -> DataFrame:
    """Per current restaurant and date: the temperature between its three nearest stations.

    Stations weigh by the inverse square of their distance. The choice of stations
    is the same for all dates; a date uses those of them that report on it.
    """
    pairs = pairs_within(
        E.placed_current(raw, geocoder_log), E.stations(obs), STATION_RANGE_KM, ("lat", "lng"), ("s_lat", "s_lng")
    ).select("id", "station", "distance_km")
    nearest_first = Window.partitionBy("id").orderBy("distance_km", "station")
    used = pairs.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= STATIONS_USED)
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)), F.lit(2.0))
    values = W.station_day_values(W.latest_temperatures(obs))
    estimate = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    return (
        used.select("id", "station", weight.alias("weight"))
        .join(values, "station")
        .groupBy("id", "wthr_date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("stations"),
            # Rounding must not carry a mean of equal values beyond them.
            F.least(F.greatest(estimate, F.min("value")), F.max("value")).alias("avg_tmpr_c"),
        )
    )


def report_revisions(
    raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame, published_at: dt.datetime, last_date: str
) -> DataFrame:
    """Cell temperatures up to ``last_date`` that changed since the report of ``published_at``.

    Both reports come from one pass: every reading key keeps its latest row of all
    time and its latest row by ``published_at``.
    """
    known = F.col("loaded_at") <= F.lit(published_at)
    rank = F.struct("loaded_at", "avg_tmpr_c")
    readings = (
        obs.where(F.col("wthr_date") <= last_date)
        .groupBy("station", "wthr_date", "lat", "lng")
        .agg(
            F.max_by("avg_tmpr_c", rank).alias("new_c"),
            F.max_by(F.when(known, F.col("avg_tmpr_c")), F.when(known, rank)).alias("old_c"),
            F.count_if(known).alias("old_rows"),
        )
    )
    cells = with_geohash(readings, "lat", "lng").where(F.col("geohash").isNotNull())
    reports = cells.groupBy("geohash", "wthr_date").agg(
        F.count_if(F.col("old_rows") > 0).alias("old_readings"),
        F.count(F.lit(1)).alias("new_readings"),
        F.avg("old_c").alias("old_avg_c"),
        F.avg("new_c").alias("new_avg_c"),
    )
    same = (F.col("old_readings") == F.col("new_readings")) & F.coalesce(
        F.abs(F.col("old_avg_c") - F.col("new_avg_c")) <= REPORT_TOLERANCE_C,
        F.col("old_avg_c").isNull() & F.col("new_avg_c").isNull(),
    )
    here = E.current_with_cell(raw, geocoder_log).groupBy("geohash").agg(F.count(F.lit(1)).alias("restaurants"))
    added = F.col("old_readings") == 0
    return reports.where(~same).join(here, "geohash").select(
        "geohash",
        "wthr_date",
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(~added, F.col("old_readings")).alias("old_readings"),
        "new_readings",
        "old_avg_c",
        "new_avg_c",
        "restaurants",
    )


def temperature_forecast(raw: DataFrame, obs: DataFrame, geocoder_log: DataFrame, last_known: dt.date) -> DataFrame:
    """Daily temperature of restaurant cells for the two weeks after ``last_known``.

    The forecast is the cell's mean over the season so far. Two weeks ahead, the day's
    weather is beyond reach, and this mean came closer than means of recent weeks.
    Cells need values on at least thirty dates. ``avg_tmpr_c`` is what was measured, if anything.
    """
    cells = bounded_cells(E.current_with_cell(raw, geocoder_log))
    days = W.cell_daily_weather(obs).join(cells, "geohash", "left_semi").where(F.col("avg_tmpr_c").isNotNull())
    until = F.lit((last_known + dt.timedelta(days=FORECAST_DAYS)).isoformat())
    known = F.col("wthr_date") <= last_known.isoformat()
    ahead = (F.col("wthr_date") > last_known.isoformat()) & (F.col("wthr_date") <= until)
    # At most fourteen measured values a cell travel along, so the days are read once.
    per_cell = days.groupBy("geohash").agg(
        F.count_if(known).alias("dates"),
        F.avg(F.when(known, F.col("avg_tmpr_c"))).alias("predicted_c"),
        F.map_from_entries(F.collect_list(F.when(ahead, F.struct("wthr_date", "avg_tmpr_c")))).alias("measured"),
    )
    first = F.lit(last_known + dt.timedelta(days=1))
    dates = F.sequence(first, F.lit(last_known + dt.timedelta(days=FORECAST_DAYS)))
    return (
        per_cell.where(F.col("dates") >= FORECAST_MIN_DATES)
        .withColumn("wthr_date", F.explode(F.transform(dates, lambda d: d.cast("string"))))
        .select(
            "geohash",
            "wthr_date",
            F.least(F.greatest("predicted_c", F.lit(-60.0)), F.lit(60.0)).alias("predicted_c"),
            F.try_element_at("measured", F.col("wthr_date")).alias("avg_tmpr_c"),
        )
    )

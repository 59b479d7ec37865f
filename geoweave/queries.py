"""Named jobs over a folder of input tables (``<tables_dir>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
tables are those of the enrichment job: ``restaurants`` (CSV drop rows),
``weather_obs`` (readings with their folder's year, month and day),
``geocoder_responses`` (lookup log), ``archive_members`` (members of weather
ZIP archives) and ``weather_files`` (listing of a merged weather tree).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import geocoding as G
from geoweave.plans import enrichment as E
from geoweave.plans import restaurant_weather as RW
from geoweave.plans import restaurants as R
from geoweave.plans import weather as W
from geoweave.sources import file_tree as FT
from geoweave.session import new_folder
from geoweave.sources import sinks
from geoweave.sources import tables as T


def _r(spark, d):
    return T.restaurants(spark, d)


def _w(spark, d):
    return T.weather_obs(spark, d)


def _g(spark, d):
    return T.geocoder_responses(spark, d)


# --- restaurants -----------------------------------------------------------


def restaurant_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.restaurant_address(_r(spark, tables_dir))


def missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_coordinates(_r(spark, tables_dir))


def addresses_to_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.addresses_to_geocode(_r(spark, tables_dir))


def restaurant_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.restaurant_cells(_r(spark, tables_dir))


def restaurant_coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coordinate_quality_counts(_r(spark, tables_dir))


def restaurant_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_rows(_r(spark, tables_dir))


def restaurant_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.id_conflicts(_r(spark, tables_dir))


def restaurant_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_versions(_r(spark, tables_dir))


def franchise_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.franchise_name_variants(_r(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_name_variants(_r(spark, tables_dir))


def restaurant_location_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_outliers(_r(spark, tables_dir))


def restaurant_cell_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cell_moves(_r(spark, tables_dir))


def near_duplicate_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.near_duplicates(_r(spark, tables_dir))


# --- geocoding -------------------------------------------------------------


def parse_geocoder_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geoweave.functions.geocode import with_parsed_reply

    return with_parsed_reply(_g(spark, tables_dir)).select(
        "request_id", "address", "http_status", "status_code", "status_message",
        "result_count", "confidence", "lat", "lng",
    )


def geocode_reply_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.judged_replies(_g(spark, tables_dir)).select(
        "request_id", "address", "requested_at", "status", "lat", "lng"
    )


def resolve_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.resolve_addresses(_g(spark, tables_dir))


def geocode_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.attempt_stats(_g(spark, tables_dir))


def addresses_needing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.addresses_needing_lookup(_r(spark, tables_dir), G.resolve_addresses(_g(spark, tables_dir)))


def geocode_vs_known_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geoweave.functions.geodesy import haversine_km
    from geoweave.operators.median import grouped_medians

    raw = _r(spark, tables_dir)
    ok = G.resolve_addresses(_g(spark, tables_dir)).where(F.col("status") == "ok").select(
        "address", F.col("lat").alias("geo_lat"), F.col("lng").alias("geo_lng")
    )
    known = R.with_address(R.with_quality(raw)).where(F.col("quality") == "ok").join(
        ok.select("address"), "address", "left_semi"
    )
    medians = grouped_medians(known, ["address"], {"lat": "median_lat", "lng": "median_lng"})
    return (
        ok.join(medians, "address")
        .select(
            "address", "geo_lat", "geo_lng", "median_lat", "median_lng",
            F.col("n").alias("known_rows"),
            haversine_km("geo_lat", "geo_lng", "median_lat", "median_lng").alias("distance_km"),
        )
    )


# --- weather ---------------------------------------------------------------


def weather_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_cells(_w(spark, tables_dir))


def prepare_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.prepare_observations(_w(spark, tables_dir))


def weather_coordinate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.coordinate_quarantine(_w(spark, tables_dir))


def weather_folder_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.folder_date_mismatch(_w(spark, tables_dir))


def weather_unit_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.unit_mismatch(_w(spark, tables_dir))


def weather_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.duplicate_readings(_w(spark, tables_dir))


def weather_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.latest_readings(_w(spark, tables_dir))


def late_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.late_rows(_w(spark, tables_dir))


def station_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.station_completeness(_w(spark, tables_dir))


def station_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.station_gap_fill(_w(spark, tables_dir))


def station_reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.station_anomalies(_w(spark, tables_dir))


def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.station_points(_w(spark, tables_dir))


def cell_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.cell_daily_weather(_w(spark, tables_dir))


def cell_rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rolling_7day(_w(spark, tables_dir))


def cell_day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.day_over_day(_w(spark, tables_dir))


def approx_distinct_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_stations_per_day(_w(spark, tables_dir))


def approx_cell_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_cell_quantiles(_w(spark, tables_dir))


# --- restaurants joined to weather -----------------------------------------


def prepare_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.prepare_restaurants(_r(spark, tables_dir), _g(spark, tables_dir))


def enrichment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the whole job writes, computed from the tables without files."""
    return E.enrichment_rows(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurant_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.restaurant_daily_temperature(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurant_hot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.restaurant_hot_days(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurant_rain_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.restaurant_rain_days(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurant_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.restaurant_monthly_weather(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def franchise_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.franchise_temperature_summary(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurants_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.restaurants_per_cell(_r(spark, tables_dir), _g(spark, tables_dir))


def franchise_presence_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.franchise_presence_per_cell(_r(spark, tables_dir), _g(spark, tables_dir))


def join_fanout_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_fanout_by_cell(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def top_cells_by_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.top_cells_by_fanout(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def unmatched_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.unmatched_restaurants(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def weather_cells_without_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.weather_cells_without_restaurants(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def enrichment_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrichment_coverage_by_country(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def hottest_restaurant_cells_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.hottest_cells_per_day(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def neighbor_cell_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.neighbor_cell_weather(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.nearest_station(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def stations_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stations_within_radius(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def geohash_prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.geohash_prefix_rollup(_r(spark, tables_dir), _g(spark, tables_dir))


def cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.cell_bounds(_r(spark, tables_dir), _g(spark, tables_dir))


def adaptive_cell_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.adaptive_cell_split(_r(spark, tables_dir), _g(spark, tables_dir))


def hot_zone_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.hot_zone_components(_r(spark, tables_dir), _g(spark, tables_dir))


# --- archives and the weather file tree ------------------------------------


def _m(spark, d):
    return T.archive_members(spark, d)


def weather_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.day_inventory(T.weather_files(spark, tables_dir))


def weather_file_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.file_anomalies(T.weather_files(spark, tables_dir))


def weather_small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.small_file_plan(T.weather_files(spark, tables_dir))


def weather_range(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Readings whose folder date lies in [first, last] (table form, no tree)."""
    return W.folder_range(_w(spark, tables_dir), first, last)


# --- restaurants and weather over time ---------------------------------------


def weather_at_past_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RW.weather_at_past_locations(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def restaurant_interpolated_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RW.interpolated_temperature(_r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir))


def weather_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the July report since it was published on 1 August."""
    return RW.report_revisions(
        _r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir),
        dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc), "2023-07-30",
    )


def cell_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last two weeks of August, forecast from the season before them."""
    return RW.temperature_forecast(
        _r(spark, tables_dir), _w(spark, tables_dir), _g(spark, tables_dir), dt.date(2023, 8, 17)
    )


# --- learned jobs ----------------------------------------------------------


def temperature_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geoweave.plans.models import temperature_imputation as impute

    return impute(_w(spark, tables_dir))


def restaurant_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geoweave.functions.coordinates import in_world
    from geoweave.plans.models import location_clusters

    cur = E.current_with_cell(_r(spark, tables_dir), _g(spark, tables_dir)).where(in_world("lat", "lng"))
    return location_clusters(cur)

"""Restaurant-side jobs: parsing drops, addresses, cells, versions and data-quality reports.

Functions named after a report take the raw restaurant rows (as delivered in
CSV drops, coordinates still text) and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.coordinates import (
    build_address,
    coordinate_quality,
    in_world,
    missing_coordinate,
)
from geoweave.functions.geodesy import haversine_km
from geoweave.functions.geohash import with_geohash
from geoweave.functions.text import country_key, normalize_name
from geoweave.operators.geocoding import attach_geocoded
from geoweave.operators.median import grouped_medians
from geoweave.operators.spatial import pairs_within
from geoweave.operators.versions import latest_per_key, repeated_rows
from geoweave.sources.restaurant_csv import with_parsed_coordinates

RAW_COLUMNS = [
    "id",
    "franchise_id",
    "franchise_name",
    "restaurant_franchise_id",
    "country",
    "city",
    "lat",
    "lng",
    "source_file",
]

OUTLIER_KM = 100.0
OUTLIER_MIN_ROWS = 5
NEAR_DUPLICATE_KM = 0.05


def batch_date(source_file="source_file"):
    """The ``YYYY-MM-DD`` after ``batch=`` in a drop's file path ('' when absent)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"batch=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)


def parsed(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Rows with lat/lng parsed to doubles and ``coord_status``."""
    return with_parsed_coordinates(raw.select(*columns))


def with_address(df: DataFrame) -> DataFrame:
    return df.withColumn("address", build_address("city", "country"))


def restaurant_address(raw: DataFrame) -> DataFrame:
    """Every row with its geocoding address, text kept exactly."""
    return with_address(raw).select("id", "source_file", "city", "country", "address")


def addresses_needing_lookup(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Needed addresses without a usable answer yet, with what earlier lookups gave."""
    known = resolved.select("address", F.col("status").alias("last_status"), F.col("attempts").alias("__a"))
    return (
        addresses_to_geocode(raw)
        .join(known, "address", "left")
        .where(F.col("last_status").isNull() | (F.col("last_status") != "ok"))
        .select("address", "rows", "last_status", F.coalesce("__a", F.lit(0)).cast("bigint").alias("attempts"))
    )


def missing_coordinates(raw: DataFrame) -> DataFrame:
    """Rows whose parsed lat or lng is null, with the address to look up."""
    return (
        with_address(parsed(raw))
        .where(missing_coordinate("lat", "lng"))
        .select("id", "source_file", "lat", "lng", "address")
    )


def addresses_to_geocode(raw: DataFrame) -> DataFrame:
    """Distinct non-empty addresses needing a lookup, with the rows waiting on each."""
    return (
        missing_coordinates(raw)
        .where(F.col("address") != "")
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def restaurant_cells(raw: DataFrame) -> DataFrame:
    """Every row with the cell of its own parsed coordinates, no geocoding."""
    return with_geohash(parsed(raw), "lat", "lng").select(
        "id", "source_file", "city", "country", "lat", "lng", "geohash"
    )


def coordinate_quality_counts(raw: DataFrame) -> DataFrame:
    """Rows per source file and coordinate quality."""
    return (
        with_quality(raw)
        .groupBy("source_file", "quality")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def with_quality(raw: DataFrame) -> DataFrame:
    p = parsed(raw)
    return p.withColumn("quality", coordinate_quality("coord_status", "lat", "lng"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical values, with their copies."""
    return repeated_rows(raw.select(*RAW_COLUMNS))


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids arriving with more than one version of their data."""
    version = F.struct(*[c for c in RAW_COLUMNS if c not in ("id", "source_file")])
    per_version = raw.groupBy("id", version.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_version.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")
    )
    files = raw.groupBy("id").agg(F.count_distinct("source_file").alias("files"))
    return stats.where(F.col("versions") >= 2).join(files, "id").select("id", "versions", "rows", "files")


def latest_versions(raw: DataFrame) -> DataFrame:
    """One current row per id: latest batch, then the greatest source file."""
    return latest_per_key(raw.select(*RAW_COLUMNS), ["id"], [batch_date(), "source_file"])


def with_bucket(rows: DataFrame, buckets: int = 64) -> DataFrame:
    """``rows`` with a ``bucket`` by id, for tables that change a few buckets at a time."""
    return rows.withColumn("bucket", F.pmod("id", F.lit(buckets)).cast("int"))


def merge_into_master(master: DataFrame | None, drops: DataFrame) -> DataFrame:
    """Upsert drops into a master table keyed by id, the latest batch winning.

    Merging the same drops again changes nothing: the winner of a key is a
    maximum over the union, and a maximum absorbs repeats.
    """
    rows = drops.select(*RAW_COLUMNS)
    if master is not None:
        rows = master.select(*RAW_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def prepare(rows: DataFrame, resolved: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Parse coordinates, build the address, fill missing coordinates, add the cell.

    ``resolved`` is a one-row-per-address table (address, status, lat, lng).
    Each missing coordinate is filled independently; present ones are kept. ``columns``
    are those of ``rows`` to keep, lat and lng among them.
    """
    if taken := {"address", "geocoded", "geohash", "coord_status"} & set(columns):
        raise ValueError(f"columns that this step adds are there already: {', '.join(sorted(taken))}")
    p = with_address(parsed(rows, columns)).drop("coord_status")
    g = attach_geocoded(p, resolved)
    filled = g.withColumns(
        {
            "lat": F.coalesce(F.col("lat"), F.get(F.col("geocoded"), 0)),
            "lng": F.coalesce(F.col("lng"), F.get(F.col("geocoded"), 1)),
        }
    )
    return with_geohash(filled, "lat", "lng").select(*columns, "address", "geocoded", "geohash")


def current(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Prepared current restaurants: one row per id."""
    return prepare(latest_versions(raw), resolved)


def _normalized_lookup(raw: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their normalised key (the UDF sees each value once)."""
    return (
        raw.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .withColumn("__norm", normalize_name(F.col(column)))
    )


def franchise_name_variants(raw: DataFrame) -> DataFrame:
    """Per franchise id: rows, distinct raw and normalised names, and the most used raw name."""
    rows = raw.where(F.col("franchise_id").isNotNull())
    per_name = rows.groupBy("franchise_id", "franchise_name").agg(F.count(F.lit(1)).alias("n"))
    lookup = _normalized_lookup(raw, "franchise_name")
    named = per_name.join(lookup, "franchise_name", "left")
    return named.groupBy("franchise_id").agg(
        F.sum("n").alias("rows"),
        F.count("franchise_name").alias("raw_names"),
        F.count_distinct("__norm").alias("normal_names"),
        F.min(
            F.when(F.col("franchise_name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("franchise_name").alias("name")))
        )["name"].alias("top_name"),
    )


def with_place_keys(df: DataFrame) -> DataFrame:
    """Add ``country_key`` and ``city_key`` (normalised city) to rows."""
    lookup = _normalized_lookup(df, "city").withColumnRenamed("__norm", "city_key")
    return df.join(lookup, "city", "left").withColumn("country_key", country_key("country"))


def city_name_variants(raw: DataFrame) -> DataFrame:
    """City spellings that differ only in case, spacing or Unicode form, per country."""
    keyed = with_place_keys(raw.select("country", "city"))
    keyed = keyed.where(
        F.col("country_key").isNotNull() & F.col("city_key").isNotNull() & (F.col("city_key") != "")
    )
    return (
        keyed.groupBy("country_key", "city_key")
        .agg(F.count_distinct("city").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def location_outliers(raw: DataFrame) -> DataFrame:
    """Rows placed more than 100 km from the median point of their city."""
    good = with_quality(raw).where(F.col("quality") == "ok")
    keyed = with_place_keys(good).where(
        F.col("country_key").isNotNull() & F.col("city_key").isNotNull() & (F.col("city_key") != "")
    )
    keys = ["country_key", "city_key"]
    centers = grouped_medians(keyed, keys, {"lat": "center_lat", "lng": "center_lng"}).where(F.col("n") >= OUTLIER_MIN_ROWS).drop("n")
    dist = haversine_km("lat", "lng", "center_lat", "center_lng")
    return (
        keyed.join(centers, keys)
        .withColumn("distance_km", dist)
        .where(F.col("distance_km") > OUTLIER_KM)
        .select("id", "source_file", "country_key", "city_key", "lat", "lng", "distance_km")
    )


def cell_moves(raw: DataFrame) -> DataFrame:
    """Ids whose latest version lies in another cell than their earliest version."""
    cells = with_geohash(parsed(raw), "lat", "lng").select(
        "id", "source_file", "geohash", batch_date().alias("batch")
    )
    # Different rows of one id in the same file are ordered by their cell, so ties resolve the same way every run.
    order = F.struct("batch", "source_file", F.coalesce("geohash", F.lit("")))
    moves = cells.groupBy("id").agg(
        F.min_by("geohash", order).alias("old_cell"), F.max_by("geohash", order).alias("new_cell")
    )
    return moves.where(~F.col("old_cell").eqNullSafe(F.col("new_cell")))


def near_duplicates(raw: DataFrame) -> DataFrame:
    """Pairs of distinct ids of one franchise placed within 50 m of each other."""
    cur = parsed(latest_versions(raw)).where(
        F.col("franchise_id").isNotNull() & in_world("lat", "lng")
    )
    a = cur.select(F.col("id").alias("id_a"), "franchise_id", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"))
    b = cur.select(F.col("id").alias("id_b"), "franchise_id", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"))
    pairs = pairs_within(
        a, b, NEAR_DUPLICATE_KM, ("lat_a", "lng_a"), ("lat_b", "lng_b"), extra_keys=["franchise_id"]
    )
    return pairs.where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", "franchise_id", (F.col("distance_km") * 1000.0).alias("distance_m")
    )

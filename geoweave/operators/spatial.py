"""Distance joins and cell-grid graph operators.

Distance joins never compare all pairs: points go on the cube grid of
:mod:`geoweave.functions.geodesy`, one side is expanded to its 27 neighbouring
cells, and the equi-join on cell keys yields candidates that are then checked
with the exact great-circle distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geodesy import (
    EARTH_RADIUS_KM,
    chord_for_arc_km,
    explode_cube_neighbors,
    haversine_km,
    with_cube_cell,
)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_cols: tuple[str, str] = ("lat", "lng"),
    right_cols: tuple[str, str] = ("lat", "lng"),
    extra_keys: Sequence[str] = (),
    distance_col: str = "distance_km",
) -> DataFrame:
    """Every (left row, right row) pair within ``radius_km`` of each other.

    ``extra_keys`` are additional equality conditions (for example a franchise
    id), joined together with the cell keys. Column names other than the keys
    must differ between the sides. Exact: the grid only prunes pairs that
    cannot be within the radius.
    """
    side = max(chord_for_arc_km(radius_km), 1e-6)
    lat_l, lng_l = left_cols
    lat_r, lng_r = right_cols
    lcells = explode_cube_neighbors(with_cube_cell(left, lat_l, lng_l, side, "__l"), "__l", "__k")
    lcells = lcells.drop("__lx", "__ly", "__lz")
    rcells = with_cube_cell(right, lat_r, lng_r, side, "__k")
    keys = [*extra_keys, "__kx", "__ky", "__kz"]
    # Sorted and merged, since a broadcast of the 27-fold side would fill every task's memory with it.
    joined = lcells.hint("merge").join(rcells, keys).drop("__kx", "__ky", "__kz")
    dist = haversine_km(F.col(lat_l), F.col(lng_l), F.col(lat_r), F.col(lng_r))
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= radius_km)


EARTH_AREA_KM2 = 510_065_622.0
CROWD = 64
LEAST_RADIUS_KM = 0.1


def uncrowded_radius(points: DataFrame, cols: tuple[str, str], radius_km: float, growth: float = 4.0) -> float:
    """``radius_km``, made smaller until no search cell of that size holds more than ``CROWD`` points.

    Stops at ``LEAST_RADIUS_KM``, since points at the same place never part.
    """
    while radius_km > LEAST_RADIUS_KM:
        cells = with_cube_cell(points, *cols, chord_for_arc_km(radius_km), "__c").groupBy("__cx", "__cy", "__cz").count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CROWD:
            break
        radius_km = max(radius_km / growth, LEAST_RADIUS_KM)
    return radius_km


def nearest(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: tuple[str, str] = ("lat", "lng"),
    right_cols: tuple[str, str] = ("lat", "lng"),
    first_radius_km: float | None = None,
    growth: float = 4.0,
) -> DataFrame:
    """For each left row, the right row at the smallest great-circle distance.

    Searches radius ``r`` first; a left row with any partner within ``r`` is
    settled, because its nearest partner must lie within ``r`` too. The rest
    try a radius ``growth`` times larger, up to half the Earth's circumference,
    which reaches every point. By default the first radius is twice the mean
    spacing of the right points, or less where they stand in clusters, so most rows
    settle early with a bounded number of candidates. Inputs and each round's leftovers are checkpointed
    (the session's checkpoint folder must be set), and the search stops once
    no row is left. Ties go to the smallest ``right_key``. A left row finds no
    partner only when ``right`` is empty.
    """
    max_km = EARTH_RADIUS_KM * 3.141592653589793
    stations = right.select(right_key, *right_cols).checkpoint()
    pending = left.select(left_key, *left_cols).checkpoint()
    if first_radius_km is None:
        n = max(stations.count(), 1)
        first_radius_km = uncrowded_radius(stations, right_cols, min(2.0 * (EARTH_AREA_KM2 / n) ** 0.5, max_km), growth)
    results = []
    radius = first_radius_km
    while True:
        radius = min(radius, max_km)
        pairs = pairs_within(pending, stations, radius, left_cols, right_cols)
        best = (
            pairs.groupBy(left_key)
            .agg(F.min(F.struct("distance_km", right_key)).alias("__b"))
            .select(left_key, F.col(f"__b.{right_key}").alias(right_key), F.col("__b.distance_km").alias("distance_km"))
            .checkpoint()
        )
        results.append(best)
        if radius >= max_km:
            break
        # Materialised so that each round starts from data, not from the plans of all earlier rounds.
        pending = pending.join(best.select(left_key), left_key, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        radius *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has columns ``src`` and ``dst`` (either direction suffices).
    Labels are propagated as the minimum over neighbours until nothing
    changes, however many rounds that takes; every few rounds the labels are
    checkpointed to cut the lineage (the session's checkpoint folder must be set).
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = nodes.select(F.col(node).alias("id"), F.col(node).alias("label"))
    round_no = 0
    while True:
        incoming = und.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("cand")
        )
        new = (
            labels.join(incoming.groupBy("id").agg(F.min("cand").alias("cand")), "id", "left")
            .select("id", F.least("label", F.coalesce("cand", "label")).alias("label"))
        )
        if round_no % 4 == 3:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        round_no += 1
        if changed == 0:
            break
    return labels.withColumnRenamed("id", node)


def adaptive_cells(
    points: DataFrame,
    geohash_max: str,
    max_per_cell: int = 50,
    min_precision: int = 4,
    max_precision: int = 8,
) -> DataFrame:
    """Split crowded cells until none holds more than ``max_per_cell`` points.

    ``geohash_max`` holds each point's geohash at ``max_precision``; its
    prefixes are its cells at coarser precisions. Because a cell never holds
    fewer points than any of its children, the top-down splitting ends in the
    cells whose prefix is the shortest one with at most ``max_per_cell``
    points (or ``max_precision``). All prefix counts come from one aggregation.
    """
    precisions = list(range(min_precision, max_precision + 1))
    prefixes = points.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("precision"), F.substring(geohash_max, 1, p).alias("cell"))
                    for p in precisions
                ]
            )
        ).alias("__p")
    ).select("__p.precision", "__p.cell")
    counts = prefixes.groupBy("precision", "cell").agg(F.count(F.lit(1)).alias("restaurants"))
    parents = counts.select(
        (F.col("precision") + 1).alias("precision"),
        F.col("cell").alias("parent"),
        F.col("restaurants").alias("parent_restaurants"),
    )
    child = counts.withColumn(
        "parent",
        F.when(F.col("precision") > min_precision, F.substr("cell", F.lit(1), F.col("precision") - 1)),
    )
    joined = child.join(parents, ["precision", "parent"], "left")
    final = joined.where(
        ((F.col("restaurants") <= max_per_cell) | (F.col("precision") == max_precision))
        & ((F.col("precision") == min_precision) | (F.col("parent_restaurants") > max_per_cell))
    )
    return final.select("cell", F.col("precision").cast("int").alias("precision"), "restaurants")

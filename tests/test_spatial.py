from pyspark.sql import functions as F

from geoweave.functions.geodesy import haversine_km
from geoweave.operators import spatial


def test_nearest_starts_small_among_clustered_stations(spark):
    # Made-up places: 900 stations on a grid of about 1 km in one city, and one far away.
    stations = [(f"S{i:03}", 48.0 + i // 30 * 0.01, 11.0 + i % 30 * 0.015) for i in range(900)] + [("far", -30.0, 140.0)]
    places = [(1, 48.102, 11.101), (2, 48.2, 11.2), (3, -31.0, 141.0), (4, 48.0, 11.0)]
    right = spark.createDataFrame(stations, "station string, s_lat double, s_lng double")
    left = spark.createDataFrame(places, "id long, lat double, lng double")

    radius = spatial.uncrowded_radius(right, ("s_lat", "s_lng"), 1500.0)
    candidates = spatial.pairs_within(left, right, radius, right_cols=("s_lat", "s_lng")).groupBy("id").count()
    assert radius < 10 and all(r["count"] <= 27 * spatial.CROWD for r in candidates.collect())

    found = spatial.nearest(left, right, "id", "station", right_cols=("s_lat", "s_lng"))
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    every = left.join(right, how="cross").groupBy("id").agg(F.min(F.struct(distance, "station"))["station"].alias("station"))
    assert {r["id"]: r["station"] for r in found.collect()} == {r["id"]: r["station"] for r in every.collect()}


def test_stations_at_one_place_end_the_search_for_a_radius(spark):
    right = spark.range(200).selectExpr("id", "10.0D as lat", "20.0D as lng")
    assert spatial.uncrowded_radius(right, ("lat", "lng"), 1500.0) == spatial.LEAST_RADIUS_KM


def test_multiplied_points_are_not_held_in_memory(spark):
    a = spark.createDataFrame([(1, 50.0, 8.0), (2, -3.0, 179.99)], "a long, lat double, lng double")
    b = spark.createDataFrame([(7, 50.01, 8.0), (8, -3.0, -179.99), (9, 0.0, 0.0)], "b long, b_lat double, b_lng double")
    pairs = spatial.pairs_within(a, b, 5.0, ("lat", "lng"), ("b_lat", "b_lng"))
    assert {(r.a, r.b) for r in pairs.collect()} == {(1, 7), (2, 8)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

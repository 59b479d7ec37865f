import math

import pytest
from pyspark.sql import functions as F

from geoweave.functions.geohash import GEOHASH_ALPHABET, with_cell_bounds, with_geohash

# (lat, lng, expected geohash); None means the point cannot be hashed.
VECTORS = [
    (37.7749, -122.4194, "9q8y"),
    (40.7128, -74.006, "dr5r"),
    (40.0, -75.0, "dr4e"),
    (43.6532, -79.3832, "dpz8"),
    (-25.437, -49.281, "6gkz"),
    (-8.7, 115.164, "qw3y"),
    (51.502, 0.0, "u10h"),
    (51.502, -0.001, "gcpu"),
    (0.0, 0.0, "s000"),
    (-90.0, -180.0, "0000"),
    (0.0, 180.0, "8000"),
    (90.0, 0.0, None),
    (float("nan"), 0.0, None),
    (None, 1.0, None),
    (10.0, float("inf"), None),
    (10.0, 180.0001, None),
]


def bisect_geohash(lat, lng, precision=4):
    """Independent encoder by interval halving, for comparison."""
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
        return None
    if not (-90 <= lat < 90) or abs(lng) > 180:
        return None
    if lng == 180.0:
        lng = -180.0
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, even = [], True
    while len(bits) < 5 * precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bits.append(1 if lng >= mid else 0)
            lng_lo, lng_hi = (mid, lng_hi) if lng >= mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


def test_known_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in VECTORS], "lat double, lng double")
    got = [r["geohash"] for r in with_geohash(df, "lat", "lng").collect()]
    assert got == [g for _, _, g in VECTORS]


def test_matches_bisection_on_edges_and_random_points(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 89.999), rnd.uniform(-180, 180)) for _ in range(3000)]
    # Every interior cell edge and the doubles on either side of it.
    for k in range(1, 1024):
        edge = -180 + k * 0.3515625
        pts += [(10.0, edge), (10.0, math.nextafter(edge, -math.inf)), (10.0, math.nextafter(edge, math.inf))]
    for k in range(1, 1024):
        edge = -90 + k * 0.17578125
        pts += [(edge, 10.0), (math.nextafter(edge, -math.inf), 10.0)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = [(r["lat"], r["lng"], r["geohash"]) for r in with_geohash(df, "lat", "lng").collect()]
    bad = [(a, b, g, bisect_geohash(a, b)) for a, b, g in got if g != bisect_geohash(a, b)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("precision", [1, 3, 5, 8])
def test_other_precisions_match_bisection(spark, precision):
    import random

    rnd = random.Random(precision)
    pts = [(rnd.uniform(-90, 89.999), rnd.uniform(-180, 180)) for _ in range(500)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    rows = with_geohash(df, "lat", "lng", precision=precision).collect()
    assert all(r["geohash"] == bisect_geohash(r["lat"], r["lng"], precision) for r in rows)


def test_prefix_of_finer_cell_is_coarser_cell(spark):
    df = spark.createDataFrame([(37.7749, -122.4194), (-33.9, 151.2)], "lat double, lng double")
    rows = with_geohash(with_geohash(df, "lat", "lng", "g4"), "lat", "lng", "g8", precision=8).collect()
    assert all(r["g8"][:4] == r["g4"] for r in rows)


def test_cell_bounds_contain_their_points(spark):
    df = spark.createDataFrame([(37.7749, -122.4194), (0.0, 0.0), (-90.0, -180.0)], "lat double, lng double")
    rows = with_cell_bounds(with_geohash(df, "lat", "lng"), "geohash").collect()
    for r in rows:
        assert r["min_lat"] <= r["lat"] < r["max_lat"]
        assert r["min_lng"] <= r["lng"] < r["max_lng"]
        assert r["max_lat"] - r["min_lat"] == 0.17578125
        assert r["max_lng"] - r["min_lng"] == 0.3515625


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lng double")
    plan = with_geohash(df, "lat", "lng")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

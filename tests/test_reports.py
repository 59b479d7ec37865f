import math
import os

from pyspark.sql import functions as F

import geoweave.queries as Q
from geoweave.functions.geohash import GEOHASH_ALPHABET


def _xy(gh):
    code = 0
    for ch in gh:
        code = code * 32 + GEOHASH_ALPHABET.index(ch)
    x = sum(((code >> (2 * i + 1)) & 1) << i for i in range(10))
    y = sum(((code >> (2 * i)) & 1) << i for i in range(10))
    return x, y


def test_hot_zones_match_union_find(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    per = {r["geohash"]: r["restaurants"] for r in Q.restaurants_per_cell(spark, tables).collect() if r["restaurants"] >= 20}
    parent = {g: g for g in per}

    def find(g):
        while parent[g] != g:
            g = parent[g]
        return g

    xy = {g: _xy(g) for g in per}
    for a in per:
        for b in per:
            (ax, ay), (bx, by) = xy[a], xy[b]
            if a < b and abs(ay - by) <= 1 and (ax - bx) % 1024 in (0, 1, 1023):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    zones = {}
    for g in per:
        zones.setdefault(find(g), []).append(g)
    want = {g: (min(z), len(z), sum(per[c] for c in z)) for z in zones.values() for g in z}
    got = {r["geohash"]: (r["zone"], r["zone_cells"], r["zone_restaurants"]) for r in Q.hot_zone_components(spark, tables).collect()}
    assert got == want


def test_approximations_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    obs = spark.read.parquet(os.path.join(tables, "weather_obs.parquet"))
    exact = {
        (r["year"], r["month"], r["day"]): (r["n"], r["rows"])
        for r in obs.groupBy("year", "month", "day").agg(F.count_distinct("station").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    for r in Q.approx_distinct_stations_per_day(spark, tables).collect():
        n, rows = exact[(r["year"], r["month"], r["day"])]
        assert r["rows"] == rows and abs(r["stations_est"] - n) <= 0.1 * n

    values = {}
    for r in Q.prepare_weather_observations(spark, tables).where("geohash IS NOT NULL AND avg_tmpr_c IS NOT NULL").select("geohash", "avg_tmpr_c").collect():
        values.setdefault(r["geohash"], []).append(r["avg_tmpr_c"])
    for r in Q.approx_cell_temperature_quantiles(spark, tables).collect():
        vs = sorted(values[r["geohash"]])
        n = len(vs)
        assert r["readings"] == n
        for q, got in ((0.5, r["p50_c"]), (0.9, r["p90_c"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_hottest_ranking_treats_last_bit_differences_as_ties(spark):
    from geoweave.plans.enrichment import rank_hottest

    # Made-up cell-day means: two cells whose means differ only in the last bit, as two
    # summation orders of the same readings can give, and one clearly hotter cell.
    tied = 17.3
    days = spark.createDataFrame(
        [
            ("2023-07-26", "gbqt", math.nextafter(tied, math.inf)),
            ("2023-07-26", "gbjm", tied),
            ("2023-07-26", "u000", 20.0),
            ("2023-07-27", "gbqt", 1.0),
        ],
        "wthr_date string, geohash string, avg_tmpr_c double",
    )
    rows = [tuple(r) for r in rank_hottest(days, 2).orderBy("wthr_date", "rank").collect()]
    assert [(d, r, g) for d, r, g, _ in rows] == [
        ("2023-07-26", 1, "u000"),
        ("2023-07-26", 2, "gbjm"),
        ("2023-07-27", 1, "gbqt"),
    ]

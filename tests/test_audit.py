import datetime as dt
import glob
import os
import shutil

from geoweave.plans.enrichment import audit_enrichment, run_enrichment

LOG_SCHEMA = "request_id bigint, address string, attempt int, requested_at timestamp, http_status int, body string"
WEATHER_SCHEMA = (
    "station string, lat double, lng double, wthr_date string, avg_tmpr_c double, avg_tmpr_f double,"
    " precip_mm double, loaded_at timestamp, year int, month int, day int"
)


def _inputs(spark, workdir):
    # Made-up drops: two restaurants share a cell, one has no coordinates and no logged lookup.
    drops = os.path.join(workdir, "restaurant_csv")
    os.makedirs(os.path.join(drops, "batch=1"))
    with open(os.path.join(drops, "batch=1", "part-00000.csv"), "w", encoding="utf-8") as fh:
        fh.write(
            "id,franchise_id,franchise_name,restaurant_franchise_id,country,city,lat,lng\n"
            '1,7,"Old Spoon",100,"US","Dillon","44.50","-78.20"\n'
            '2,8,"Kettle",200,"US","Dillon","44.51","-78.21"\n'
            '3,9,"Nowhere",300,"US","Lost","",""\n'
        )
    tree = os.path.join(workdir, "weather")
    t = dt.datetime(2023, 7, 1, 12)
    rows = [
        ("S1", 44.50, -78.20, "2023-07-01", 20.0, 68.0, 0.0, t, 2023, 7, 1),
        ("S2", 44.52, -78.22, "2023-07-01", 21.0, 69.8, 1.0, t, 2023, 7, 1),
        ("S3", 10.00, 10.00, "2023-07-01", 30.0, 86.0, 0.0, t, 2023, 7, 1),
    ]
    spark.createDataFrame(rows, WEATHER_SCHEMA).write.partitionBy("year", "month", "day").parquet(tree)
    log = spark.createDataFrame([], LOG_SCHEMA)
    return drops, tree, log


def _cell(spark, lat, lng):
    from geoweave.functions.geohash import with_geohash

    return with_geohash(spark.createDataFrame([(lat, lng)], "lat double, lng double"), "lat", "lng", "g").first()["g"]


def test_clean_run_matches_prediction(spark, workdir):
    drops, tree, log = _inputs(spark, workdir)
    target = os.path.join(workdir, "enriched")
    run_enrichment(spark, drops, tree, log, target)
    got = {r["geohash"]: tuple(r)[1:] for r in audit_enrichment(spark, drops, tree, log, target).collect()}
    # Two restaurants times two readings in the shared cell; the restaurant without a cell once.
    assert got == {_cell(spark, 44.5, -78.2): (4, 4, 0, "ok"), None: (1, 1, 0, "ok")}


def test_repeated_file_shows_extra_rows(spark, workdir):
    drops, tree, log = _inputs(spark, workdir)
    target = os.path.join(workdir, "enriched")
    run_enrichment(spark, drops, tree, log, target)
    cell = _cell(spark, 44.5, -78.2)
    part = sorted(glob.glob(os.path.join(target, "**", f"geohash={cell}", "*.parquet"), recursive=True))[0]
    # A second copy of one published file, as a faulty rerun could leave behind.
    shutil.copy(part, part.replace(".parquet", "-copy.parquet"))
    got = {r["geohash"]: r for r in audit_enrichment(spark, drops, tree, log, target).collect()}
    assert got[cell]["status"] == "extra_rows" and got[cell]["difference"] > 0
    assert got[None]["status"] == "ok"

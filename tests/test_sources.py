import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from geoweave.sources import file_tree as FT
from geoweave.sources.restaurant_csv import ingest_restaurants, read_restaurant_drops, write_unparsable


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_columns_match_by_header_name(spark, workdir):
    # Made-up drops for the test, including junk coordinate text.
    root = os.path.join(workdir, "restaurant_csv")
    _write(
        os.path.join(root, "batch=2023-05-02", "part-00000.csv"),
        'id,franchise_id,franchise_name,restaurant_franchise_id,country,city,lat,lng\n'
        '1,7,"Old Spoon",100,"US","Dillon","",""\n'
        '2,7,"Old Spoon",100,"US",,"44.5","-78.2"\n',
    )
    # Same columns, lng before lat and country before franchise_name.
    _write(
        os.path.join(root, "batch=2023-06-15", "part-00001.csv"),
        'id,lng,lat,country,franchise_id,franchise_name,restaurant_franchise_id,city\n'
        '3,"2.35","48.85","FR",8,"Kettle, Inc",200," Paris "\n'
        '4,"abc","1,5","FR",,"Kettle",200,"Lyon"\n',
    )
    rows = {r["id"]: r for r in read_restaurant_drops(spark, root).collect()}
    assert rows[1]["lat"] == "" and rows[1]["city"] == "Dillon"
    assert rows[2]["city"] is None and rows[2]["lng"] == "-78.2"
    assert (rows[3]["lat"], rows[3]["lng"], rows[3]["city"], rows[3]["franchise_name"]) == ("48.85", "2.35", " Paris ", "Kettle, Inc")
    assert rows[3]["source_file"] == "restaurant_csv/batch=2023-06-15/part-00001.csv"
    assert rows[4]["franchise_id"] is None
    parsed = {r["id"]: r for r in ingest_restaurants(read_restaurant_drops(spark, root)).collect()}
    assert parsed[1]["coord_status"] == "missing" and parsed[3]["coord_status"] == "ok"
    assert parsed[4]["coord_status"] == "unparsable"
    q = os.path.join(workdir, "quarantine")
    write_unparsable(read_restaurant_drops(spark, root), q)
    from geoweave.sources.sinks import latest_commit

    bad = spark.read.parquet(os.path.join(q, "runs", latest_commit(spark, q))).collect()
    assert [(r["id"], r["lat_text"], r["lng_text"]) for r in bad] == [(4, "1,5", "abc")]


def test_file_tree_rules(spark):
    listing = spark.createDataFrame(
        [
            ("year=2023/month=10/day=05/a.parquet", 10),
            ("year=2023/month=10/day=06/b.parquet", 0),
            ("year=2023/month=10/day=06/extra/c.parquet", 5),
            ("month=10/year=2023/day=2/d.parquet", 5),
            ("year=2023/month=10/day=10/e.parquet", 5),
            ("year=2023/month=10/day=07/notes.txt", 5),
            ("year=2023/month=10/day=xx/f.parquet", 5),
            (".staging/year=2023/month=10/day=08/g.parquet", 5),
            ("year=2023/month=10/day=09/.h.parquet.crc", 5),
            ("year=2023/month=10/i.parquet", 5),
        ],
        "path string, size long",
    ).withColumn("modified_at", F.current_timestamp())
    days = [tuple(r) for r in FT.day_inventory(listing).collect()]
    assert days == [(2023, 10, 2), (2023, 10, 5), (2023, 10, 6), (2023, 10, 10)]
    reasons = {r["path"]: r["reason"] for r in FT.file_anomalies(listing).collect()}
    assert reasons == {
        "year=2023/month=10/day=07/notes.txt": "not_parquet",
        "year=2023/month=10/day=xx/f.parquet": "no_day",
        ".staging/year=2023/month=10/day=08/g.parquet": "hidden",
        "year=2023/month=10/day=09/.h.parquet.crc": "hidden",
        "year=2023/month=10/i.parquet": "no_day",
    }
    small = {(r["day"]): (r["files"], r["empty_files"], r["target_files"]) for r in FT.small_file_plan(listing).collect()}
    assert small[6] == (2, 1, 1)


def _zip(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)


def test_a_real_tree_is_listed_whole(spark, workdir):
    # Made-up tree: two days, one with an empty file, beside hidden, foreign and misplaced files.
    files = {
        "year=2023/month=10/day=05/a.parquet": b"x",
        "year=2023/month=10/day=06/b.parquet": b"",
        "year=2023/month=10/day=07/notes.txt": b"x",
        "year=2023/month=10/day=09/.h.parquet.crc": b"xyz",
        "year=2023/month=10/day=xx/f.parquet": b"x",
        "_temporary/.staging/year=2023/month=10/day=08/g%20 ü[1].parquet": b"x",
        "_SUCCESS": b"",
    }
    for path, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(workdir, path)), exist_ok=True)
        with open(os.path.join(workdir, path), "wb") as file:
            file.write(data)
    os.makedirs(os.path.join(workdir, "year=2024", "empty"))
    listing = FT.list_tree(spark, workdir)
    assert {r.path: r.size for r in listing.collect()} == {path: len(data) for path, data in files.items()}
    assert [tuple(r) for r in FT.day_inventory(listing).collect()] == [(2023, 10, 5), (2023, 10, 6)]
    reasons = {r.path: r.reason for r in FT.judged_files(listing).where("reason is not null or day is null").collect()}
    assert sorted(reasons.values()) == ["hidden", "hidden", "no_day", "not_parquet", "not_parquet"]
    assert FT.list_tree(spark, os.path.join(workdir, "year=2024")).count() == 0


def test_each_drop_is_parsed_once(spark, workdir):
    wide = ",".join(f"x{i}" for i in range(200))
    for name, text in {
        "a[1].csv": "city,country,lat,lng\nParis,FR,1,2\n",
        "b.csv": "city,country,lat,lng\nRome,IT,3,4\n",
        "c.csv": f"{wide},lng,lat,country,city\n{wide},6,5,ES,Vigo\n",
        "empty.csv": "",
    }.items():
        _write(os.path.join(workdir, "drops", name), text)
    rows = read_restaurant_drops(spark, os.path.join(workdir, "drops"))
    assert sorted((r.city, r.lat, r.lng) for r in rows.collect()) == [("Paris", "1", "2"), ("Rome", "3", "4"), ("Vigo", "5", "6")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 2 and "Join" not in plan and "Exchange" not in plan  # one scan for each header

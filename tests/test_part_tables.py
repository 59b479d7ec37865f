"""Tables that change part by part: reruns after a stop, untouched files, and deliveries. All rows are made up."""

import datetime as dt
import glob
import os

import pytest
from geoweave.plans.restaurants import latest_versions
from geoweave.streaming import restaurant_drops as drops


def _files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True) if "/data/" in p}


def _restaurant(i, lat, batch="2023-05-02", city="Paris"):
    return (i, 1, "Spoon", 1, "FR", city, lat, "2.3", f"restaurant_csv/batch={batch}/part-0.csv")


def _reading(day, temperature, loaded, lat=48.8):
    return ("S1", lat, 2.3, f"2023-07-{day:02d}", temperature, None, 0.0, dt.datetime(2023, 7, loaded), 2023, 7, day)


def _rows(df):
    return sorted(df.collect(), key=str)


def _stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_an_upsert_writes_only_the_buckets_it_changes(spark, workdir):
    first = spark.createDataFrame([_restaurant(i, "48.8") for i in range(300)], drops.MASTER_SCHEMA)
    assert drops.upsert_drops(spark, first, workdir)
    before = _files(workdir)
    assert drops.upsert_drops(spark, first, workdir) is None and _files(workdir) == before
    second = spark.createDataFrame([_restaurant(7, "50.1", "2023-06-01"), _restaurant(8, "0", "2023-01-01")], drops.MASTER_SCHEMA)
    drops.upsert_drops(spark, second, workdir)
    assert len(_files(workdir)) == len(before) + 1
    assert _rows(drops.read_master(spark, workdir)) == _rows(latest_versions(first.union(second)))

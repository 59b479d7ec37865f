"""Inputs of other shapes, and steps that must survive failures and reruns."""

import datetime as dt
import json
import os

import pytest

from geoweave.operators.geocoding import geocode_addresses, resolve_addresses
from geoweave.plans.restaurants import prepare
from geoweave.plans.weather import station_gap_fill
from geoweave.sources import sinks
from geoweave.sources.restaurant_csv import read_restaurant_drops


def _drop(workdir, name, text):
    path = os.path.join(workdir, "drops", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_headers_with_missing_extra_and_reordered_columns(spark, workdir):
    _drop(workdir, "a.csv", "city,country,lat,lng,phone\nParis,FR,48.85,2.35,123\n")
    wide = ",".join(f"x{i}" for i in range(40))
    _drop(workdir, "b.csv", f"{wide},lng,lat,country,city,id\n{wide},2.1,41.4,ES,Barcelona,7\n")
    _drop(workdir, "c.csv", 'id,city,country,lat,lng\n8,"The ""Old""\nTown",DE,1,2\n')
    rows = {r.city: r for r in read_restaurant_drops(spark, os.path.join(workdir, "drops")).collect()}
    assert rows["Paris"].lat == "48.85" and rows["Paris"].id is None
    assert (rows["Barcelona"].id, rows["Barcelona"].lng) == (7, "2.1")
    assert rows['The "Old"\nTown'].country == "DE"


def test_a_file_without_a_usable_header_stops_the_job(spark, workdir):
    _drop(workdir, "good.csv", "city,country,lat,lng\nParis,FR,1,2\n")
    _drop(workdir, "headless.csv", "Rome,IT,3,4\n")
    with pytest.raises(ValueError, match="headless.csv"):
        read_restaurant_drops(spark, os.path.join(workdir, "drops"))


def test_only_a_missing_path_counts_as_nothing_committed(spark, workdir):
    assert sinks.latest_commit(spark, os.path.join(workdir, "nowhere")) is None

    def storage_error():
        raise OSError("storage is away")

    with pytest.raises(OSError):
        sinks.if_present(storage_error)


class KnownPlace:
    """A geocoding service made up for the test: it knows one point for every address."""

    def __call__(self, address):
        result = {"confidence": 9, "geometry": {"lat": 48.85, "lng": 2.35}}
        return 200, json.dumps({"status": {"code": 200, "message": "OK"}, "results": [result]})


def test_live_lookups_fill_missing_coordinates(spark, workdir):
    log = geocode_addresses(spark.createDataFrame([("Paris, FR",)], "address string"), KnownPlace(), backoff_s=0.0)
    log.write.parquet(os.path.join(workdir, "log"))  # stored before use, so nothing is asked twice
    resolved = resolve_addresses(spark.read.parquet(os.path.join(workdir, "log")))
    _drop(workdir, "a.csv", "id,city,country,lat,lng\n1,Paris,FR,,\n")
    row = prepare(read_restaurant_drops(spark, os.path.join(workdir, "drops")), resolved).first()
    assert (row.lat, row.lng) == (48.85, 2.35)

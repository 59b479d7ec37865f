from pyspark.sql import functions as F

from geoweave.functions.coordinates import build_address, coordinate_status, parse_coordinate


def test_parse_and_status(spark):
    # lat text, lng text, parsed lat, parsed lng, status
    rows = [
        (" 53.516 ", "-3.010 ", 53.516, -3.01, "ok"),
        ("", "1.5", None, 1.5, "missing"),
        (None, None, None, None, "missing"),
        ("N/A", "2.0", None, 2.0, "unparsable"),
        ("53,450", "", None, None, "unparsable"),
        ("null", "1", None, 1.0, "unparsable"),
        ("0.000", "0", 0.0, 0.0, "ok"),
        ("1e2", "+5", 100.0, 5.0, "ok"),
        ("abc", None, None, None, "unparsable"),
        ("   ", "?", None, None, "unparsable"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, *_ in rows], "lat string, lng string")
    got = df.select(
        parse_coordinate("lat").alias("a"), parse_coordinate("lng").alias("b"), coordinate_status("lat", "lng").alias("s")
    ).collect()
    assert [(r["a"], r["b"], r["s"]) for r in got] == [(a, b, s) for _, _, a, b, s in rows]


def test_address_skips_nulls_and_keeps_text(spark):
    df = spark.createDataFrame(
        [("Paris", "FR"), (None, "US"), ("", "US"), (None, None), (" Lumerre ", "fr")], "city string, country string"
    )
    got = [r[0] for r in df.select(build_address("city", "country")).collect()]
    assert got == ["Paris, FR", "US", ", US", "", " Lumerre , fr"]

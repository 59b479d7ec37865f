import os

from pyspark.sql import types as T

from geoweave.sources import sinks

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("geohash", T.StringType())])


def test_round_trip_keeps_digit_cells_and_nulls(spark, workdir):
    df = spark.createDataFrame([(1, "0123"), (2, "0456"), (3, None)], SCHEMA)
    target = os.path.join(workdir, "out")
    sinks.write_by_cell(df, target)
    back = sorted((r["id"], r["geohash"]) for r in sinks.read_by_cell(spark, target, SCHEMA).collect())
    assert back == [(1, "0123"), (2, "0456"), (3, None)]
    assert os.path.isdir(os.path.join(target, "geohash=__HIVE_DEFAULT_PARTITION__"))


def test_rewrite_with_fewer_cells_removes_old_ones(spark, workdir):
    target = os.path.join(workdir, "out")
    sinks.write_by_cell(spark.createDataFrame([(1, "aaaa"), (2, "bbbb")], SCHEMA), target)
    sinks.write_by_cell(spark.createDataFrame([(3, "aaaa")], SCHEMA), target)
    assert not os.path.exists(os.path.join(target, "geohash=bbbb"))
    assert [r["id"] for r in sinks.read_by_cell(spark, target, SCHEMA).collect()] == [3]


def test_uncommitted_snapshot_is_invisible(spark, workdir):
    target = os.path.join(workdir, "snap")
    first = sinks.publish_snapshot(spark.createDataFrame([(1, "aaaa")], SCHEMA), target)
    # A run that wrote data but never committed (for example, it was stopped).
    sinks.write_by_cell(spark.createDataFrame([(9, "zzzz")], SCHEMA), os.path.join(target, "runs", "99999999T000000Z-stopped"))
    assert sinks.latest_commit(spark, target) == first
    assert [r["id"] for r in sinks.read_published(spark, target, SCHEMA).collect()] == [1]
    sinks.publish_snapshot(spark.createDataFrame([(2, "bbbb")], SCHEMA), target)
    assert [r["id"] for r in sinks.read_published(spark, target, SCHEMA).collect()] == [2]

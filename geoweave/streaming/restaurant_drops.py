"""Applying restaurant CSV drops as they arrive to a master table with one row per id.

Each micro-batch holds the rows of newly arrived drop files. It is merged
into the master table with the rules of
:func:`geoweave.plans.restaurants.latest_versions` (latest batch date, then the
greatest source file); only the buckets of ids that change are written again. The
merge is a maximum per id, so replaying a batch leaves the master unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoweave.plans.restaurants import RAW_COLUMNS, merge_into_master
from geoweave.sources import part_tables
from geoweave.sources.restaurant_csv import read_drop_files

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("franchise_id", T.IntegerType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def read_drops_stream(spark: SparkSession, root: str) -> DataFrame:
    """The paths of drop files under ``root`` as they arrive; the files are not read yet."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter="*.csv", recursiveFileLookup="true")
        .load(root)
        .select("path")
    )


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """The current row of every id taken in so far."""
    return part_tables.read_merged(spark, master, "restaurants", MASTER_SCHEMA)


def upsert_drops(spark: SparkSession, drops: DataFrame, master: str) -> str | None:
    """Merge restaurant rows into the master table; returns the run id, or None if nothing changed."""
    return part_tables.merge_by_key(spark, master, "restaurants", drops.select(*RAW_COLUMNS), ["id"], merge_into_master)


def upsert_batch(files: DataFrame, master: str, base: str) -> None:
    """Merge the rows of newly arrived files into the master table."""
    upsert_drops(files.sparkSession, read_drop_files(files, base), master)


def run_drops_stream(
    spark: SparkSession, root: str, master: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    base = root.rstrip("/").rsplit("/", 1)[0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            upsert_batch(batch, master, base)

    writer = read_drops_stream(spark, root).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q

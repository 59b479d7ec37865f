"""File listings of a weather tree: which files count as data, and for which day.

A listing is a DataFrame of ``path`` (relative to the tree root), ``size`` and
``modified_at``. The rules follow how a partitioned Parquet reader sees a tree:

* a file counts when its name ends in ``.parquet`` and no folder or file name on
  its path starts with ``.``; zero-byte files count too;
* its day comes from ``year=``, ``month=`` and ``day=`` folder segments, in any
  order, each value all digits (``day=05`` is 5); folders below a day do not
  change the day.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.session import stored
from geoweave.sources.stores import file_system, qualified

SMALL_FILE_BYTES = 1_048_576
TARGET_FILE_BYTES = 134_217_728
_BATCH_ROWS = 10_000


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file at any depth below ``root``, hidden and empty ones included.

    Spark's own file sources leave out names starting with ``.`` or ``_`` and empty files, so
    executors ask the storage itself. Folders of one level are listed in parallel, then those below
    them. No file is opened. A folder that cannot be listed fails the job.
    """
    top = qualified(spark, root)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, base = file_system(top)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{folder}"))
                for at in range(0, len(found), _BATCH_ROWS):
                    part = found[at : at + _BATCH_ROWS]
                    yield pa.record_batch(
                        {
                            "path": pa.array([folder + f.base_name for f in part], pa.string()),
                            "size": pa.array([f.size for f in part], pa.int64()),
                            "modified_at": pa.array([f.mtime for f in part], pa.timestamp("us", "UTC")),
                            "is_folder": [f.type == pafs.FileType.Directory for f in part],
                        }
                    )

    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        listed = folders.repartition("path").mapInArrow(entries, "path string, size long, modified_at timestamp, is_folder boolean")
        listed = stored(listed, "listing")
        files.append(listed.where("not is_folder").drop("is_folder"))
        folders = listed.where("is_folder").select(F.concat("path", F.lit("/")).alias("path"))
    return functools.reduce(DataFrame.union, files)


def _folders(path: Column) -> Column:
    segs = F.split(path, "/")
    return F.slice(segs, 1, F.size(segs) - 1)


def _segment_value(path: Column, key: str) -> Column:
    """Text after ``key=`` in the first folder segment that starts with it."""
    hits = F.filter(_folders(path), lambda s: s.startswith(f"{key}="))
    return F.substr(F.get(hits, 0), F.lit(len(key) + 2))


def _int_value(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def with_file_day(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``hidden``, ``is_parquet`` and the ``year, month, day`` of each file."""
    p = F.col(path)
    segs = F.split(p, "/")
    return df.withColumns(
        {
            "hidden": F.exists(segs, lambda s: s.startswith(".")),
            "is_parquet": F.element_at(segs, -1).endswith(".parquet"),
            "year": _int_value(_segment_value(p, "year")),
            "month": _int_value(_segment_value(p, "month")),
            "day": _int_value(_segment_value(p, "day")),
        }
    )


def _day_known() -> Column:
    return F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()


def counted_files(listing: DataFrame) -> DataFrame:
    """Files that the day inventory counts, with their day."""
    return with_file_day(listing).where(~F.col("hidden") & F.col("is_parquet") & _day_known())


def day_inventory(listing: DataFrame) -> DataFrame:
    """Distinct days holding at least one visible Parquet file, in order."""
    return (
        counted_files(listing)
        .select("year", "month", "day")
        .distinct()
        .orderBy("year", "month", "day")
    )


def judged_files(listing: DataFrame) -> DataFrame:
    """Every file with the day that it feeds, or else the first ``reason`` why the inventory ignores it."""
    reason = (
        F.when(F.col("hidden"), F.lit("hidden"))
        .when(~F.col("is_parquet"), F.lit("not_parquet"))
        .when(~_day_known(), F.lit("no_day"))
    )
    judged = with_file_day(listing).withColumn("reason", reason)
    return judged.select("path", "size", "reason", *(F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("year", "month", "day")))


def file_anomalies(listing: DataFrame) -> DataFrame:
    """Files the inventory ignores, with the first reason that applies."""
    return judged_files(listing).where(F.col("reason").isNotNull()).select("path", "size", "reason")


def small_file_plan(
    listing: DataFrame, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Per day: files, bytes, small and empty files, and the file count after compaction."""
    return (
        counted_files(listing)
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size").alias("bytes"),
            F.count_if(F.col("size") < small_bytes).alias("small_files"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
        )
        .withColumn(
            "target_files",
            F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("bytes") / F.lit(target_bytes)).cast("bigint")),
        )
    )
